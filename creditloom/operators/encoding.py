"""Encode loans as feature vectors: median imputation, standardisation and one-hot encoding."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import cached_property
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    array_repeat,
    coalesce,
    col,
    concat,
    count,
    get,
    greatest,
    lit,
    octet_length,
    signum,
    struct,
    when,
)

from creditloom.functions.json_documents import nested_literal
from creditloom.functions.loan_fields import (
    category,
    parse_numeric_feature,
    require_features,
    source_column,
)
from creditloom.operators.frequencies import Frequencies, unpivot_columns
from creditloom.operators.joins import ROW_OVERHEAD_BYTES, skew_aware_join
from creditloom.operators.ranking import add_row_numbers
from creditloom.sources import files
from creditloom.sources.tables import create_local_table
from creditloom.sources.workspace import run_concurrently

ENCODER_FILE = "encoder.json"
# Up to this many categories, a per-row linear search is cheaper than a join.
MAX_LINEAR_SEARCH_CATEGORIES = 64


@dataclass(frozen=True)
class EncodedFeature:
    """One element of a feature vector: a standardised numeric value, or a 0/1 indicator if ``category`` is set."""

    source: str
    category: str | None = None
    fill: float | None = None
    mean: float | None = None
    scale: float | None = None

    @property
    def name(self) -> str:
        return (
            self.source if self.category is None else f"{self.source}_{self.category}"
        )

    def value(self, loans: DataFrame) -> Column:
        """Return the imputed and standardised value of a numeric feature."""
        return (
            coalesce(parse_numeric_feature(loans, self.source), lit(self.fill))
            - self.mean
        ) / self.scale


@dataclass(frozen=True)
class Encoder:
    """A fitted, row-wise feature encoder that accepts both raw and parsed loans.

    It stores one input per dense vector element (or per weight of a model unit), so its size is comparable to a few
    output rows. For columns whose cardinality is too high for dense vectors, ``Vocabulary`` keeps categories in Spark.
    """

    inputs: tuple[EncodedFeature, ...]

    @classmethod
    def fit(
        cls,
        loans: DataFrame,
        numeric_cols: Sequence[str],
        categorical_cols: Sequence[str] = (),
    ) -> Encoder:
        """Fit on loans with parsed numeric columns. Each column's first category in code-point order is dropped."""
        statistics, indicators = run_concurrently(
            loans.sparkSession,
            lambda: scaling_statistics(loans, numeric_cols),
            lambda: _build_indicator_features(loans, categorical_cols),
        )
        return cls((*cls.from_statistics(statistics).inputs, *indicators))

    @classmethod
    def from_statistics(cls, statistics: Iterable[Mapping]) -> Encoder:
        return cls(
            tuple(
                EncodedFeature(
                    row["feature"], None, row["median"], row["mean"], row["scale"]
                )
                for row in statistics
            )
        )

    @classmethod
    def from_records(cls, records: Iterable[Mapping]) -> Encoder:
        return cls(tuple(EncodedFeature(**record) for record in records))

    def to_records(self) -> list[dict]:
        return [asdict(feature) for feature in self.inputs]

    def save(self, spark: SparkSession, directory: str) -> None:
        files.write_json(spark, f"{directory}/{ENCODER_FILE}", self.to_records())

    @staticmethod
    def is_saved(spark: SparkSession, directory: str) -> bool:
        return files.exists(spark, f"{directory}/{ENCODER_FILE}")

    @classmethod
    def load(cls, spark: SparkSession, directory: str) -> Encoder:
        return cls.from_records(files.read_json(spark, f"{directory}/{ENCODER_FILE}"))

    @property
    def names(self) -> list[str]:
        return [feature.name for feature in self.inputs]

    @property
    def width(self) -> int:
        return len(self.inputs)

    def source_columns(self, loans: DataFrame) -> list[str]:
        """Return the source columns needed to build the vector. Raise an error if any is missing."""
        sources = [feature.source for feature in self.inputs]
        require_features(loans, sources, "build the model's inputs")
        return list(dict.fromkeys(source_column(loans, source) for source in sources))

    def vector(self, loans: DataFrame) -> Column:
        """The ``array<double>`` of all inputs. A category that was not seen in fitting sets no indicator."""
        return self.dense_of(self.codes(loans))

    def sparse_vector(self, loans: DataFrame) -> Column:
        """Return the sparse feature vector as a struct of ``positions`` and ``values``, with one entry per field."""
        return self.sparse_of(self.codes(loans))

    @cached_property
    def fields(self) -> dict[int, list[EncodedFeature]]:
        """Input groups keyed by start index. Each is one numeric feature or consecutive categories of one column."""
        fields, group, seen = {}, [], set()
        for position, feature in enumerate(self.inputs):
            if (
                not group
                or None in (feature.category, group[0].category)
                or feature.source != group[0].source
                or feature in seen
            ):
                group = fields.setdefault(position, [])
                seen = set()
            group.append(feature)
            seen.add(feature)
        return fields

    def with_places(self, loans: DataFrame) -> DataFrame:
        """Join category indices for high-cardinality fields so that ``codes`` can skip the linear search."""
        for start, group in self.fields.items():
            if len(group) > MAX_LINEAR_SEARCH_CATEGORIES:
                rows = [
                    {"_category": feature.category, f"_place{start}": index}
                    for index, feature in enumerate(group, 1)
                ]
                lookup_df = create_local_table(
                    loans.sparkSession, rows, f"_category string, _place{start} int"
                )
                size_bytes = sum(
                    len(feature.category.encode()) + ROW_OVERHEAD_BYTES
                    for feature in group
                )
                keyed_df = loans.withColumn("_category", category(group[0].source))
                loans = skew_aware_join(
                    keyed_df, lookup_df, "_category", how="left", table_bytes=size_bytes
                ).drop("_category")
        return loans

    def codes(self, loans: DataFrame) -> list[Column]:
        """Return one code per field: the scaled value, or the 1-based category index (0 if it has no indicator)."""

        def encode_field(start: int, group: Sequence[EncodedFeature]) -> Column:
            if group[0].category is None:
                return group[0].value(loans)
            if f"_place{start}" in loans.columns:
                return coalesce(f"_place{start}", lit(0))
            categories = nested_literal(
                [feature.category for feature in group], "array<string>"
            )
            return array_position(categories, category(group[0].source)).cast("int")

        return [encode_field(start, group) for start, group in self.fields.items()]

    def dense_of(self, codes: Sequence[Column]) -> Column:
        arrays = [array().cast("array<double>")]
        for is_numeric, fields in groupby(
            zip(self.fields.values(), codes), lambda field: field[0][0].category is None
        ):
            if is_numeric:
                arrays.append(array(*(code for _, code in fields)))
            else:
                arrays += (_one_hot(code, len(group)) for group, code in fields)
        return concat(*arrays)

    def sparse_of(self, codes: Sequence[Column]) -> Column:
        positions, values = [], []
        for (start, group), code in zip(self.fields.items(), codes):
            is_numeric = group[0].category is None
            positions.append(
                lit(start) if is_numeric else greatest(code + (start - 1), lit(start))
            )
            values.append(code if is_numeric else signum(code))
        positions = array(*positions).cast("array<int>")
        values = array(*values).cast("array<double>")
        return struct(positions.alias("positions"), values.alias("values"))

    def expanded(self, sparse: Column) -> Column:
        """Convert a sparse vector produced by this encoder to a dense vector."""
        codes = []
        for i, (start, group) in enumerate(self.fields.items()):
            value = sparse["values"][i]
            category_index = sparse["positions"][i] - start + 1
            codes.append(
                value
                if group[0].category is None
                else value.cast("int") * category_index
            )
        return self.dense_of(codes)

    def filled_count(self, loans: DataFrame) -> Column:
        """Count the imputed numeric features in each row."""
        null_flags = (
            parse_numeric_feature(loans, feature.source).isNull()
            for feature in self.inputs
            if feature.category is None
        )
        return sum((is_null.cast("int") for is_null in null_flags), lit(0))


def scaling_statistics(loans: DataFrame, numeric_cols: Sequence[str]) -> list[dict]:
    """Compute per ``feature``, in one pass: ``n_missing``, the exact ``median``, and the ``mean`` and population standard
    deviation (``scale``) after median imputation. Constant features get scale 1; all-null features get null statistics.
    """
    stddev = col("filled_std")
    stats_df = (
        Frequencies.of_columns(loans, numeric_cols)
        .describe()
        .select(
            "feature",
            "n_missing",
            "median",
            col("filled_mean").alias("mean"),
            when(stddev == 0, 1.0).otherwise(stddev).alias("scale"),
        )
    )
    stats_by_feature = {row.feature: row.asDict() for row in stats_df.collect()}
    empty_stats = dict.fromkeys(stats_df.columns) | {"n_missing": 0}
    return [
        stats_by_feature.get(name, empty_stats | {"feature": name})
        for name in numeric_cols
    ]


def _build_indicator_features(
    loans: DataFrame, columns: Sequence[str]
) -> list[EncodedFeature]:
    count_rows = category_counts(loans, columns).collect()
    categories = {
        name: sorted(row.value for row in count_rows if row.feature == name)
        for name in columns
    }
    return [
        EncodedFeature(name, value)
        for name in columns
        for value in categories[name][1:]
    ]


def category_counts(loans: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the row count ``n`` per ``feature`` (column name) and ``value``. Nulls are counted as 'missing'."""
    filled_df = loans.select(*(category(name).alias(name) for name in columns))
    return (
        unpivot_columns(filled_df, columns, kind="string")
        .groupBy("feature", "value")
        .agg(count("*").alias("n"))
    )


@dataclass(frozen=True)
class Vocabulary:
    """A one-hot index for columns of any cardinality, stored as a DataFrame: ``feature``, ``value``, ``n``, ``position``.

    Positions are 0-based and follow the given column order, then the code-point order of each column's values. The
    first value of each column is the reference category and has a null position.
    """

    table: DataFrame
    width: int
    column_bytes: Mapping[str, int]

    @classmethod
    def fit(cls, loans: DataFrame, columns: Sequence[str]) -> Vocabulary:
        counts_df = category_counts(loans, columns)
        counts_df = counts_df.withColumn(
            "column_no", array_position(lit(list(columns)), col("feature")) - 1
        )
        numbered_df = add_row_numbers(counts_df, ["value"], within=["column_no"])
        sizes_df = numbered_df.groupBy("feature").agg(
            count("*"), F.sum(octet_length("value") + ROW_OVERHEAD_BYTES)
        )
        sizes_by_feature = {
            name: (cardinality - 1, size_bytes)
            for name, cardinality, size_bytes in sizes_df.collect()
        }
        widths, column_bytes = (
            [sizes_by_feature.get(name, (0, 0))[i] for name in columns] for i in (0, 1)
        )
        start = get(
            lit([sum(widths[:col_index]) for col_index in range(len(columns))]),
            col("column_no").cast("int"),
        )
        position = when(col("place") > 0, start + col("place") - 1)
        vocabulary_df = numbered_df.select(
            "feature", "value", "n", position.alias("position")
        )
        return cls(vocabulary_df, sum(widths), dict(zip(columns, column_bytes)))

    def sparse_positions(self, loans: DataFrame, key: str) -> DataFrame:
        """Replace the categorical columns with ``positions``, the ascending indices of the non-zero indicators."""
        encoded_df = loans.withColumns(
            {name: category(name) for name in self.column_bytes}
        )
        for name, size_bytes in self.column_bytes.items():
            categories_df = self.table.where(col("feature") == name).withColumnRenamed(
                "value", name
            )
            positions = categories_df.select(name, col("position").alias("_position"))
            encoded_df = skew_aware_join(
                encoded_df,
                positions,
                name,
                identity=key,
                how="left",
                table_bytes=size_bytes,
                key_counts=categories_df,
            )
            encoded_df = encoded_df.drop(name).withColumnRenamed("_position", name)
        positions = array_compact(array(*self.column_bytes).cast("array<bigint>"))
        return encoded_df.withColumn("positions", positions).drop(*self.column_bytes)


def _one_hot(index: Column, num_categories: int) -> Column:
    """One-hot encode a 1-based index by slicing a constant array, keeping the expression small at any cardinality."""
    zeros = array_repeat(lit(0.0), num_categories)
    return F.slice(
        concat(zeros, lit([1.0]), zeros), num_categories + 2 - index, num_categories
    )
