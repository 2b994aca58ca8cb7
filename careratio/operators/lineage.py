"""Entity resolution for facilities across name and id changes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from careratio.functions import cells
from careratio.functions.text import tidy_name
from careratio.operators.components import find_connected_components
from careratio.operators.joins import join_lookup
from careratio.operators.sizing import checkpoint_and_measure
from careratio.sources.scratch import checkpoint

_LABEL_COLUMNS = ["state", "name"]


def facility_lineage(releases: DataFrame) -> DataFrame:
    """Map each facility id in the raw releases to its lineage's smallest id and size.

    A label is a (state, normalized name) pair. Ids with the same label are linked, unless two of
    them use it in the same year, which makes the label ambiguous. Links are transitive.
    """
    facility_records = checkpoint(
        releases.select(
            cells.parse_identifier("facility_id").alias("facility_id"),
            "fiscal_year",
            cells.text("state").alias("state"),
            cells.text("facility_name").alias("name"),
        )
        .filter(F.col("facility_id").isNotNull())
        .distinct()
    )
    components = find_connected_components(_build_edges(facility_records)).toDF(
        "facility_id", "lineage_id"
    )
    non_root_counts = checkpoint_and_measure(components.groupBy("lineage_id").count())
    members = (
        facility_records.select("facility_id", F.col("facility_id").alias("lineage_id"))
        .union(components)
        .groupBy("facility_id")
        .agg(F.min("lineage_id").alias("lineage_id"))
    )
    joined_df = join_lookup(
        members, non_root_counts, ["lineage_id"], counts=non_root_counts.frame
    )
    lineage_size = F.zeroifnull("count") + 1
    return joined_df.select(
        "facility_id", "lineage_id", lineage_size.alias("lineage_size")
    )


def _build_edges(facility_records: DataFrame) -> DataFrame:
    """Build an edge from each id with an unambiguous label to that label's smallest id."""
    yearly_ids = (
        facility_records.withColumn("name", tidy_name(F.col("name")))
        .groupBy(*_LABEL_COLUMNS, "fiscal_year")
        .agg(F.min("facility_id").alias("node"), F.max("facility_id").alias("rival"))
    )
    # Window partitions stay small: one row per year, however many facilities share the label.
    label_window = Window.partitionBy(*_LABEL_COLUMNS)
    has_label = F.col("state").isNotNull() & (F.col("name") != "")
    is_unambiguous = F.bool_and(has_label & (F.col("node") == F.col("rival"))).over(
        label_window
    )
    return (
        yearly_ids.select(
            "node",
            F.min("node").over(label_window).alias("other"),
            is_unambiguous.alias("usable"),
        )
        .filter("usable")
        .drop("usable")
    )
