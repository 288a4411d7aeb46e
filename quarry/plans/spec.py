"""Dataset and column specifications for the staging pipeline."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

from quarry.functions.validation import normalized_type

FACT = "fact"
DIMENSION = "dimension"


@dataclass(frozen=True)
class ColumnSpec:
    """One configured column: name, target type, parse format and constraints."""

    name: str
    dtype: str = "string"
    fmt: str = ""
    nullable: bool = True
    primary_key: bool = False

    def __post_init__(self):
        t = normalized_type(self.dtype)
        if t in ("date", "timestamp") and not self.fmt:
            raise ValueError(f"column {self.name}: a {t} column needs a format")

    def spark_type(self) -> T.DataType:
        return T._parse_datatype_string(normalized_type(self.dtype))


@dataclass(frozen=True)
class DatasetSpec:
    """A staged dataset: which files belong to it and the shape of its rows.

    ``file_pattern`` is an unanchored regular expression searched in the file
    name. ``kind`` is ``fact`` (daily increments) or ``dimension`` (daily full
    snapshots). ``lookback_days`` bounds how far back a dimension day looks for
    the previous snapshot; ``None`` means no limit.
    """

    name: str
    file_pattern: str
    kind: str
    columns: tuple[ColumnSpec, ...]
    delimiter: str = ","
    lookback_days: int | None = 10
    partition_column: str = "dt"
    extra: dict = field(default_factory=dict)

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def primary_key(self) -> list[str]:
        return [c.name for c in self.columns if c.primary_key]

    def typed_schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.spark_type(), c.nullable) for c in self.columns])

    def raw_schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, T.StringType(), True) for c in self.columns])


def _text(name: str, **kw) -> ColumnSpec:
    return ColumnSpec(name, "string", **kw)


TRANSACTIONS = DatasetSpec(
    name="transactions",
    file_pattern="transactions*",
    kind=FACT,
    columns=(
        _text("transactionID", nullable=False, primary_key=True),
        _text("accountID"),
        ColumnSpec("transactionAmountUSD", "double"),
        _text("transactionCurrencyCode"),
        ColumnSpec("transactionDate", "date", fmt="yyyy-MM-dd"),
        _text("transactionScenario"),
        _text("transactionType"),
        _text("cardType"),
        _text("paymentBillingState"),
        _text("paymentBillingCountryCode"),
        _text("merchantIndustry"),
    ),
)

DEMOGRAPHICS = DatasetSpec(
    name="demographics",
    file_pattern="demographics*",
    kind=DIMENSION,
    columns=(
        _text("accountID", nullable=False, primary_key=True),
        ColumnSpec("creditLimit", "double"),
        _text("maritalStatus"),
        _text("sex"),
        _text("education"),
        ColumnSpec("income", "double"),
        _text("accountSetupStatus"),
        _text("badFlag"),
        ColumnSpec("age", "int"),
    ),
    lookback_days=10,
)

DATASETS = (TRANSACTIONS, DEMOGRAPHICS)
