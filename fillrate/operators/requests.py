"""Parse and validate JSON scoring requests, producing an order line or a rejection reason."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    isnull,
    lit,
    schema_of_variant,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from fillrate.columns import ORDER_LINE_COLUMNS
from fillrate.functions import first_matching_condition
from fillrate.functions.parsing import to_number

# Request fields in validation order, each mapped to the SQL condition it must satisfy.
_TEXT_FIELDS = {"SO_Number": "!= ''", "Product": "!= ''", "Pharmacy_Name": "!= ''"}
_NUMBER_FIELDS = {"Quantity_Ordered": "> 0", "Unit_Price": ">= 0"}


def parse_requests(requests: DataFrame) -> DataFrame:
    """Replace ``body`` with ``accepted``, ``reject_reason`` and the five order-line columns.

    The rejection reason is ``malformed`` if the body is not a JSON object, and otherwise the first
    field that fails validation. Text fields must be JSON strings; numbers may be quoted. Rejected
    requests have null order-line columns. This is a stateless projection, so it supports both batch
    and streaming DataFrames.
    """
    passthrough_cols = [column for column in requests.columns if column != "body"]
    raw_fields = {name.lower(): _get_json_string(name) for name in _TEXT_FIELDS}
    raw_fields |= {
        name.lower(): _get_json_field(name, "string") for name in _NUMBER_FIELDS
    }
    reject_conditions = {"malformed": "_object IS NULL"} | {
        name: f"({name.lower()} {condition}) IS NOT TRUE"
        for name, condition in (_TEXT_FIELDS | _NUMBER_FIELDS).items()
    }
    accepted = isnull("reject_reason")
    return (
        _with_parsed_json(requests)
        .withColumns(raw_fields)
        .withColumns({name.lower(): to_number(name.lower()) for name in _NUMBER_FIELDS})
        .withColumn("reject_reason", first_matching_condition(reject_conditions))
        .select(
            *passthrough_cols,
            accepted.alias("accepted"),
            "reject_reason",
            *(
                when(accepted, col(column)).alias(column)
                for column in ORDER_LINE_COLUMNS
            ),
        )
    )


def _with_parsed_json(requests: DataFrame) -> DataFrame:
    """Add ``_object``: the body as a variant if it is exactly one JSON object, else null.

    Spark's parser stops after the first value and ignores trailing content. To detect this, the
    body is wrapped in an array with its own hash appended as a sentinel. The sentinel is parsed as
    the second element only if nothing follows the object.
    """
    sentinel = xxhash64("body").cast("string")
    parsed_array = try_parse_json(
        concat(lit("["), "body", lit(","), sentinel, lit("]"))
    )
    is_single_value = try_variant_get("_sealed", "$[1]", "string") == sentinel
    is_object = col("body").rlike(r"\A\s*+\{")
    first_element = try_variant_get("_sealed", "$[0]", "variant")
    return requests.withColumn("_sealed", parsed_array).withColumn(
        "_object", when(is_single_value & is_object, first_element)
    )


def _get_json_field(name: str, data_type: str) -> Column:
    return try_variant_get("_object", f"$.{name}", data_type)


def _get_json_string(name: str) -> Column:
    return when(
        schema_of_variant(_get_json_field(name, "variant")) == "STRING",
        _get_json_field(name, "string"),
    )
