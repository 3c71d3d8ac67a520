"""Approximate aggregations using mergeable sketches, whose size doesn't grow with a group's row count."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wellstar.functions.months import year_of
from wellstar.functions.sql import literals, aliased_columns, sum_columns
from wellstar.functions.text import well_key
from wellstar.model.costs import UNIT_COST
from wellstar.quality.profiles import UNIT_COST_PERCENTILES

# 2^14 HyperLogLog buckets give a standard error of 0.8%, so a 5% error is six standard deviations.
DISTINCT_SKETCH_BITS = 14

# Accuracy for percentile_approx: the reciprocal of the maximum relative rank error.
PERCENTILE_ACCURACY = 1000


def estimate_producing_wells(marketed: DataFrame) -> DataFrame:
    """Compute exact boe and approximate distinct well counts over a cube of filing operator and year."""
    sketch = f"hll_sketch_agg(xxhash64({well_key('uwi')}), {DISTINCT_SKETCH_BITS})"
    operator_years = marketed.groupBy(
        "operator_id", *aliased_columns(annee=year_of("date_key"))
    ).agg(*sum_columns("volume_boe"), *aliased_columns(wells=sketch))
    cubed = operator_years.cube("operator_id", "annee").agg(
        *aliased_columns(
            grain="elt(int(grouping_id()) + 1, 'operator_year', 'operator', 'year', 'total')",
            production_boe="sum(volume_boe)",
            producing_wells="hll_sketch_estimate(hll_union_agg(wells))",
        )
    )
    return cubed.select(
        "grain", "operator_id", "annee", "production_boe", "producing_wells"
    )


def estimate_unit_cost_quantiles(costed_volumes: DataFrame) -> DataFrame:
    """Compute approximate percentiles of operating cost per boe, by month and product."""
    fractions = f"array({literals(UNIT_COST_PERCENTILES.values())})"
    quantiles = costed_volumes.groupBy("date_key", "product_type").agg(
        *aliased_columns(
            row_count="count(*)",
            quantiles=f"percentile_approx({UNIT_COST}, {fractions}, {PERCENTILE_ACCURACY})",
        )
    )
    quantile_columns = [
        f"quantiles[{i}] AS {name}" for i, name in enumerate(UNIT_COST_PERCENTILES)
    ]
    return quantiles.selectExpr(
        "date_key", "product_type", "row_count", *quantile_columns
    )
