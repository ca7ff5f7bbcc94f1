"""Parameters given on the command line."""

from wattline.__main__ import parameters
from wattline.plans import queries as Q


def test_values_fit_the_parameters():
    assert parameters(Q.select_series, ["sensor_ids=4200000003", "lo_ms=5"]) == {"sensor_ids": ["4200000003"], "lo_ms": 5}
    assert parameters(Q.select_series, ["sensor_ids=a,b"]) == {"sensor_ids": ["a", "b"]}
    assert parameters(Q.consumption_by_window, ["width_s=900"]) == {"width_s": 900}
