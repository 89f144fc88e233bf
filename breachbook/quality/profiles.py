"""Data quality profiles of raw lines: per-field statistics and per-feed quality metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from breachbook.functions.arithmetic import ratio, sum_or_zero
from breachbook.functions.instants import utc_date
from breachbook.functions.parsing import trim_field
from breachbook.operators.aggregates import group_count
from breachbook.operators.filters import drop_header, with_fields
from breachbook.operators.joins import lookup_join
from breachbook.schema import FIELD_POSITIONS, INCIDENT_FIELDS
from breachbook.sources.records import NUMBER_PARSERS, classify_lines, is_header_line


def profile_fields(lines: DataFrame) -> DataFrame:
    """Count the missing, empty, padded, unparsable and distinct values in each of the ten fields.

    Identical cells are pre-aggregated, so each distinct value is trimmed and parsed only once.
    """
    positions = range(len(INCIDENT_FIELDS))
    cells = drop_header(with_fields(lines), is_header_line()).select(
        F.stack(
            F.lit(len(positions)),
            *(
                expr
                for index in positions
                for expr in (F.lit(index), F.get("fields", index))
            ),
        ).alias("field_index", "cell")
    )
    all_positions = lines.sparkSession.range(0, len(positions), 1, 1).select(
        F.col("id").cast("int").alias("field_index")
    )
    cell_counts = group_count(cells, ["field_index", "cell"], "lines").unionByName(
        all_positions, allowMissingColumns=True
    )

    cell, value = F.col("cell"), F.col("value")
    is_unparsable = F.coalesce(
        *(
            F.when(F.col("field_index") == FIELD_POSITIONS[name], parse(value).isNull())
            for name, parse in NUMBER_PARSERS.items()
        )
    )

    def count_lines_if(condition: Column) -> Column:
        return sum_or_zero(F.when(condition, F.col("lines")))

    return (
        cell_counts.withColumn("value", trim_field(cell))
        .groupBy("field_index")
        .agg(
            count_lines_if(cell.isNull()).alias("absent_count"),
            count_lines_if(value == "").alias("empty_count"),
            count_lines_if(value != cell).alias("padded_count"),
            count_lines_if((value != "") & is_unparsable).alias("unparsable_count"),
            F.count_distinct(F.when(value != "", value)).alias("distinct_count"),
            F.max(F.length(cell)).alias("max_length"),
        )
    )


def score_feeds(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Count files, bad lines, duplicate records and late records per feed and year received."""
    file_years = files.select(
        "file_id", F.year(utc_date("received_at")).alias("received_year")
    )
    classified = classify_lines(
        lookup_join(lines, file_years, ["file_id"], "byte_offset")
    )
    is_record = F.col("is_record")
    group_keys = ["feed", "received_year"]
    is_late = is_record & (F.col("year") < F.col("received_year"))
    counts = classified.groupBy(
        *group_keys, F.when(is_record, F.col("line")).alias("text")
    ).agg(
        F.count_if(is_record).alias("records"),
        F.count("reason").alias("bad"),
        F.count_if(is_late).alias("late"),
    )
    totals = counts.groupBy(group_keys).agg(
        F.sum("records").alias("record_count"),
        F.sum("bad").alias("bad_count"),
        (F.sum("records") - F.count("text")).alias("repeated_count"),
        F.sum("late").alias("late_count"),
    )
    feed_files = lines.select("feed", "file_id").distinct().join(file_years, "file_id")
    scores = group_count(feed_files, group_keys, "file_count").join(totals, group_keys)
    return scores.withColumn(
        "bad_share", ratio("bad_count", F.col("record_count") + F.col("bad_count"))
    )
