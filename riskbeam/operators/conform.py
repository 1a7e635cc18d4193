"""Conform rows to a layer's declared column contract.

The contract is a small table of (layer, position, column_name, data_type,
nullable, precision, scale, max_length). Conforming keeps exactly the
contract's columns in contract order and converts each value to its declared
type; a value that does not convert becomes null instead of failing the job.
Columns outside the contract are reported and, unless allowed, dropped.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskbeam.functions.expressions import parse_event_time

SIMPLE_TYPES = {
    "bigint": "bigint",
    "int": "int",
    "double": "double",
    "string": "string",
    "boolean": "boolean",
    "date": "date",
}


@dataclass
class ContractColumn:
    name: str
    data_type: str
    nullable: bool = True
    precision: int | None = None
    scale: int | None = None
    max_length: int | None = None

    def spark_type(self) -> str:
        if self.data_type == "decimal":
            return f"decimal({self.precision},{self.scale})"
        if self.data_type in ("timestamp", "timestamp_ntz"):
            return self.data_type
        return SIMPLE_TYPES[self.data_type]


@dataclass
class Conformed:
    """Conformed rows plus the schema comparison that produced them."""

    frame: DataFrame
    extra_columns: list[str] = field(default_factory=list)
    missing_columns: list[str] = field(default_factory=list)


class SchemaMismatch(ValueError):
    """Contract columns are missing from the input and that is not allowed."""


def load_contract(column_contract: DataFrame, layer: str) -> list[ContractColumn]:
    """Contract rows of one layer, ordered by position.

    A contract has tens of rows, so it is read to the driver to build the
    projection; the data itself is never collected.
    """
    rows = column_contract.where(F.col("layer") == layer).orderBy("position").collect()
    return [
        ContractColumn(r["column_name"], r["data_type"], bool(r["nullable"]), r["precision"], r["scale"], r["max_length"])
        for r in rows
    ]


def convert(value: Column, source_type: str, target: ContractColumn) -> Column:
    """Convert one column to the contract type; failures become null.

    Time text is parsed with the event-time rules and kept as UTC wall time
    for ``timestamp_ntz``.
    """
    wanted = target.spark_type()
    if target.data_type in ("timestamp", "timestamp_ntz") and source_type == "string":
        parsed = parse_event_time(value)
        return parsed.cast("timestamp_ntz") if target.data_type == "timestamp_ntz" else parsed
    converted = value.try_cast(wanted)
    if target.max_length is not None and target.data_type == "string":
        converted = F.when(F.length(converted) <= target.max_length, converted)
    return converted


def enforce_schema(
    rows: DataFrame,
    contract: list[ContractColumn],
    allow_extra: bool = False,
    allow_missing: bool = False,
) -> Conformed:
    """Conform ``rows`` to ``contract``.

    Contract columns missing from the input raise :class:`SchemaMismatch`
    unless ``allow_missing``, in which case they are null. Input columns not
    in the contract are reported in ``extra_columns`` and dropped unless
    ``allow_extra`` (schema evolution is off by default).
    """
    types = dict(rows.dtypes)
    wanted = [c.name for c in contract]
    missing = [c.name for c in contract if c.name not in types]
    extra = [name for name in rows.columns if name not in wanted]
    if missing and not allow_missing:
        raise SchemaMismatch(f"input lacks contract columns {missing}")
    projection = []
    for column in contract:
        if column.name in types:
            value = convert(F.col(column.name), types[column.name], column)
        else:
            value = F.lit(None).cast(column.spark_type())
        projection.append(value.alias(column.name))
    if allow_extra:
        projection += [F.col(name) for name in extra]
    return Conformed(rows.select(*projection), extra, missing)


def column_report(spark: SparkSession, conformed: Conformed) -> DataFrame:
    """One row per column in which input and contract differ: ``column_name`` and ``finding`` (extra or missing)."""
    findings = [(c, "extra") for c in conformed.extra_columns] + [(c, "missing") for c in conformed.missing_columns]
    return spark.createDataFrame(findings, "column_name string, finding string")
