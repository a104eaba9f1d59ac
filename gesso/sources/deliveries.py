"""Strict parsing of delivered CSV lines. Malformed lines are quarantined instead of failing the load.

Spark's CSV reader silently repairs malformed quotes and doesn't report why it rejects a record, so lines
are tokenized with a single regular expression. It uses possessive quantifiers to avoid backtracking.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    expr,
    length,
    lit,
    regexp_extract_all,
    replace,
    size,
    transform,
    when,
)

from gesso.operators.sizing import repartition_if_small
from gesso.schemas import ARCHIVE_FIELDS
from gesso.session import run_in_parallel
from gesso.sources.csv_files import NULL_MARKER
from gesso.sources.scratch import Scratch
from gesso.sources.warehouse import Warehouse

_QUOTED_FIELD_PATTERN = '"[^"]*+(?:""[^"]*+)*+"'
_UNQUOTED_FIELD_PATTERN = '(?!")[^,]*+'
_NEXT_FIELD_PATTERN = rf"\G({_QUOTED_FIELD_PATTERN}|{_UNQUOTED_FIELD_PATTERN}),"


def _parse_field(field: Column) -> Column:
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).when(field != NULL_MARKER, field)


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse non-header, non-empty lines, adding a `status` and the archive fields (null unless it is 'ok')."""
    data_lines_df = lines_df.filter("line_no <> 1 AND line_text <> ''")
    tokenized_df = data_lines_df.withColumn(
        "fields", regexp_extract_all(expr("line_text || ','"), lit(_NEXT_FIELD_PATTERN))
    )
    # Matching stops at the first malformed field, in which case the rejoined fields differ from the original line.
    status = (
        when(expr("array_join(fields, ',') <> line_text"), "bad_quotes")
        .when(size("fields") < len(ARCHIVE_FIELDS), "too_few")
        .when(size("fields") > len(ARCHIVE_FIELDS), "too_many")
        .otherwise("ok")
    )
    validated_df = tokenized_df.withColumn("status", status)
    decoded_df = validated_df.withColumn(
        "fields", when(expr("status = 'ok'"), transform("fields", _parse_field))
    )
    field_exprs = (
        f"fields[{index}] AS {name}" for index, name in enumerate(ARCHIVE_FIELDS)
    )
    return decoded_df.selectExpr(*lines_df.columns, "status", *field_exprs)


def stage_deliveries(warehouse: Warehouse, lines_df: DataFrame) -> None:
    """Overwrite `delivered_paintings` with the valid records and `quarantined_lines` with the malformed lines."""
    with Scratch(warehouse.spark, "parsed") as scratch, warehouse.change() as change:
        parsed_df = scratch.store(
            parse_lines(repartition_if_small(lines_df, "line_id"))
        )
        rejected_df = parsed_df.filter("status <> 'ok'").withColumnRenamed(
            "status", "reason"
        )
        run_in_parallel(
            change.spark,
            partial(
                change.replace, "delivered_paintings", parsed_df.filter("status = 'ok'")
            ),
            partial(change.replace, "quarantined_lines", rejected_df),
        )
