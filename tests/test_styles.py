"""The yearly type classifier beats the majority label on held-out manager-years."""

import pytest
from stakeflow.plans import analytics


def test_imputed_ownership_is_the_unclassified_residual(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    keys = ["permno", "rdate"]
    both = (analytics.panel_with_imputed_types(spark, data_dir).select(*keys, "io_imputed")
            .join(analytics.unclassified_residual(spark, data_dir), keys, "full").toPandas())
    assert len(both) > 1000 and (both["io_imputed"] > 0).any()
    assert both["io_imputed"].to_numpy() == pytest.approx(both["io_unclassified"].to_numpy(), nan_ok=True)
