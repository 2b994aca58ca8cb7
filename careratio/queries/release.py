"""DataFrames for each transformation stage of a data folder's current release."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careratio.functions.risk import translate
from careratio.operators import cleaning, features
from careratio.operators.kpis import with_actions, with_kpis
from careratio.operators.sizing import Measured, checkpoint_and_measure
from careratio.schemas import FACT, KPIS, RATIO, RECOMMENDATIONS
from careratio.sources.folder import DataFolder, ensure_min_partitions


class Release(DataFolder):
    """A data folder that exposes the transformation stages used by the named queries.

    Each query uses the cheapest stage that has the columns it needs. Stages from `rated` onward
    compute ratio counts eagerly; everything else is lazy, and Spark prunes unused columns.
    """

    @cached_property
    def scored(self) -> DataFrame:
        """Cleaned rows without condition names, which avoids reading the measure code lookup."""
        return cleaning.clean(self.raw, conditions={}).drop("condition_name")

    @cached_property
    def clean(self) -> DataFrame:
        """Cleaned rows with condition names."""
        return cleaning.clean(self.raw, self.conditions)

    @cached_property
    def spread_clean(self) -> DataFrame:
        """Cleaned rows partitioned across all cores, for queries that write every column."""
        return cleaning.clean(ensure_min_partitions(self.raw), self.conditions)

    @cached_property
    def penalties(self) -> DataFrame:
        """`scored` with risk tiers and penalties."""
        return features.with_penalty(features.with_risk(self.scored))

    @cached_property
    def priced(self) -> DataFrame:
        """`clean` with risk tiers and penalties."""
        return features.with_penalty(features.with_risk(self.clean))

    @cached_property
    def rated(self) -> DataFrame:
        """`priced` with the four KPIs. Penalties and KPIs share ratio counts from a single scan."""
        ratio_counts = checkpoint_and_measure(
            self.clean.groupBy("condition_name", RATIO).count()
        )
        penalties_df = features.with_penalty(
            features.with_risk(self.clean), census=ratio_counts
        )
        return with_kpis(penalties_df, census=ratio_counts)

    @cached_property
    def advised(self) -> DataFrame:
        """`rated` with recommended actions and priorities."""
        return with_actions(self.rated, self.rules)

    @cached_property
    def census(self) -> Measured:
        """Ratio counts used by `fact` and its downstream stages."""
        return features.compute_ratio_counts(self.clean)

    @cached_property
    def fact(self) -> DataFrame:
        """Fact table rows: `priced` with peer comparison columns."""
        return features.features(self.clean, census=self.census).select(*FACT)

    @cached_property
    def kpis(self) -> DataFrame:
        """KPI view rows."""
        condition_name = translate(F.col("measure_name"), self.conditions)
        ratio_counts = self.census.bounding(
            self.census.frame.withColumn("condition_name", condition_name)
        )
        return with_kpis(self.fact, census=ratio_counts).select(*KPIS)

    @cached_property
    def advised_kpis(self) -> DataFrame:
        """`kpis` with recommended actions and priorities."""
        return with_actions(self.kpis, self.rules)

    @cached_property
    def recommendations(self) -> DataFrame:
        """Recommendation view rows."""
        return self.advised_kpis.select(*RECOMMENDATIONS)
