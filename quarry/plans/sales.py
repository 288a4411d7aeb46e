"""Jobs over item-outlet sales: profiling, cleaning, dummy columns and a
least-squares sales model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import canonical_label, category_from_prefix
from quarry.operators.aggregates import (covariance_correlation, crosstab, describe_columns,
                                         frequency_tables, missing_profile)
from quarry.operators.cleaning import group_modes
from quarry.operators.joins import attach_one_row
from quarry.session import work_dir
from quarry.tables import read_table

# Spelling variants of the fat-content label and their canonical form.
FAT_SYNONYMS = {"LF": "Low Fat", "low fat": "Low Fat", "reg": "Regular"}
# Item category from the first two characters of the item id.
CATEGORY_PREFIXES = {"FD": "Food", "NC": "Non-Consumable", "DR": "Drinks"}
NUMERIC_COLUMNS = ["Item_Weight", "Item_Visibility", "Item_MRP", "Item_Outlet_Sales", "Outlet_Establishment_Year"]
CATEGORICAL_COLUMNS = ["Item_Fat_Content", "Item_Type", "Outlet_Identifier", "Outlet_Size",
                       "Outlet_Location_Type", "Outlet_Type"]
CORRELATION_PAIRS = [("Item_MRP", "Item_Outlet_Sales"), ("Item_Weight", "Item_MRP"),
                     ("Item_Visibility", "Item_Outlet_Sales")]
MODEL_BASE_YEAR = 2013


def sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "outlet_sales")


def outlet_sales_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample stddev, min and max of each numeric sales column."""
    return describe_columns(sales(spark, data_dir), NUMERIC_COLUMNS)


OUTLET_SALES_DESCRIBE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, COUNT({c}) AS n, AVG({c}) AS mean, STDDEV_SAMP({c}) AS stddev, "
    f"CAST(MIN({c}) AS DOUBLE) AS min, CAST(MAX({c}) AS DOUBLE) AS max FROM outlet_sales" for c in NUMERIC_COLUMNS)


def sales_covariance_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample covariance and Pearson correlation for fixed column pairs (pairwise complete rows)."""
    return covariance_correlation(sales(spark, data_dir), CORRELATION_PAIRS)


SALES_COVARIANCE_CORRELATION_SQL = " UNION ALL ".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, COUNT(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) AS n_pairs, "
    f"COVAR_SAMP({a}, {b}) AS covariance, "
    f"CASE WHEN COUNT(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) >= 2 THEN CORR({a}, {b}) END AS correlation "
    f"FROM outlet_sales" for a, b in CORRELATION_PAIRS)


def outlet_type_size_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-filled contingency table of outlet type against outlet size."""
    return crosstab(sales(spark, data_dir), "Outlet_Type", "Outlet_Size")


OUTLET_TYPE_SIZE_CROSSTAB_SQL = """
SELECT Outlet_Type AS Outlet_Type_Outlet_Size,
  COUNT(*) FILTER (WHERE Outlet_Size = 'High') AS High, COUNT(*) FILTER (WHERE Outlet_Size = 'Medium') AS Medium,
  COUNT(*) FILTER (WHERE Outlet_Size = 'Small') AS Small, COUNT(*) FILTER (WHERE Outlet_Size IS NULL) AS "null"
FROM outlet_sales GROUP BY Outlet_Type
"""


def sales_frequency_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value counts of every categorical sales column in one table."""
    return frequency_tables(sales(spark, data_dir), CATEGORICAL_COLUMNS)


SALES_FREQUENCY_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS value, COUNT(*) AS n FROM outlet_sales GROUP BY {c}"
    for c in CATEGORICAL_COLUMNS)


def sales_missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls, blank strings and zeros in every sales column."""
    return missing_profile(sales(spark, data_dir))


_SALES_TEXT = ["Item_Identifier", "Item_Fat_Content", "Item_Type", "Outlet_Identifier", "Outlet_Size",
               "Outlet_Location_Type", "Outlet_Type"]
_SALES_ALL = ["Item_Identifier", "Item_Weight", "Item_Fat_Content", "Item_Visibility", "Item_Type", "Item_MRP",
              "Outlet_Identifier", "Outlet_Establishment_Year", "Outlet_Size", "Outlet_Location_Type", "Outlet_Type",
              "Item_Outlet_Sales"]
SALES_MISSING_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, COUNT(*) FILTER (WHERE {c} IS NULL) AS n_null, "
    + (f"COUNT(*) FILTER (WHERE trim({c}, ' ') = '')" if c in _SALES_TEXT else "CAST(0 AS BIGINT)") + " AS n_empty, "
    + ("CAST(0 AS BIGINT)" if c in _SALES_TEXT else f"COUNT(*) FILTER (WHERE {c} = 0)") + " AS n_zero, "
    "COUNT(*) AS n_rows FROM outlet_sales" for c in _SALES_ALL)


def canonical_fat(col) -> F.Column:
    return canonical_label(col, FAT_SYNONYMS)


def fat_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per canonical fat label and how many raw spellings map to it."""
    s = sales(spark, data_dir)
    return s.groupBy(canonical_fat(F.col("Item_Fat_Content")).alias("fat")).agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("Item_Fat_Content").alias("n_variants"))


FAT_LABEL_COUNTS_SQL = """
SELECT CASE Item_Fat_Content WHEN 'LF' THEN 'Low Fat' WHEN 'low fat' THEN 'Low Fat' WHEN 'reg' THEN 'Regular'
            ELSE Item_Fat_Content END AS fat, COUNT(*) AS n, COUNT(DISTINCT Item_Fat_Content) AS n_variants
FROM outlet_sales GROUP BY 1
"""


def clean_sales(df: DataFrame) -> DataFrame:
    """Canonical fat label, category, mean-filled weight and visibility, group-mode size.

    The fill values come from one-row aggregates and a per-outlet-type mode
    table (one row per type).
    """
    means = df.agg(F.avg("Item_Weight").alias("_w_mean"), F.avg("Item_Visibility").alias("_v_mean"))
    modes = group_modes(df, "Outlet_Size", "Outlet_Type").withColumnRenamed("_mode", "mode_Outlet_Size")
    out = attach_one_row(df, means).join(modes, "Outlet_Type", "left")
    return out.select(
        "*", canonical_fat(F.col("Item_Fat_Content")).alias("fat"),
        category_from_prefix(F.col("Item_Identifier"), CATEGORY_PREFIXES).alias("category"),
        F.coalesce(F.col("Item_Weight"), F.col("_w_mean")).alias("weight"),
        F.when(F.col("Item_Visibility") == 0, F.col("_v_mean")).otherwise(F.col("Item_Visibility")).alias("visibility"),
        F.coalesce(F.col("Outlet_Size"), F.col("mode_Outlet_Size")).alias("size"),
    ).drop("_w_mean", "_v_mean", "mode_Outlet_Size")


def outlet_sales_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned sales rows with the original identifiers."""
    c = clean_sales(sales(spark, data_dir))
    return c.select("Item_Identifier", "Outlet_Identifier", "fat", "category", "weight", "visibility", "size",
                    "Item_MRP", "Item_Outlet_Sales")


OUTLET_SALES_CLEANED_SQL = """
WITH m AS (SELECT AVG(Item_Weight) AS w, AVG(Item_Visibility) AS v FROM outlet_sales),
c AS (SELECT Outlet_Type, Outlet_Size, COUNT(*) AS n FROM outlet_sales WHERE Outlet_Size IS NOT NULL GROUP BY 1, 2),
mode AS (SELECT Outlet_Type, Outlet_Size AS mode_size FROM (
  SELECT *, row_number() OVER (PARTITION BY Outlet_Type ORDER BY n DESC, Outlet_Size) AS rn FROM c) t WHERE rn = 1)
SELECT s.Item_Identifier, s.Outlet_Identifier,
  CASE s.Item_Fat_Content WHEN 'LF' THEN 'Low Fat' WHEN 'low fat' THEN 'Low Fat' WHEN 'reg' THEN 'Regular'
       ELSE s.Item_Fat_Content END AS fat,
  CASE left(s.Item_Identifier, 2) WHEN 'FD' THEN 'Food' WHEN 'NC' THEN 'Non-Consumable' WHEN 'DR' THEN 'Drinks' END AS category,
  coalesce(s.Item_Weight, m.w) AS weight,
  CASE WHEN s.Item_Visibility = 0 THEN m.v ELSE s.Item_Visibility END AS visibility,
  coalesce(s.Outlet_Size, mode.mode_size) AS size, s.Item_MRP, s.Item_Outlet_Sales
FROM outlet_sales s CROSS JOIN m LEFT JOIN mode ON mode.Outlet_Type = s.Outlet_Type
"""


def dummy_columns(df: DataFrame, col: str, levels: list | None = None) -> DataFrame:
    """One 0.0/1.0 column ``<col>_<i>`` per level (ascending), no level dropped."""
    if levels is None:
        levels = sorted(r[0] for r in df.select(col).where(F.col(col).isNotNull()).distinct().collect())
    return df.select("*", *[F.when(F.col(col) == F.lit(v), 1.0).otherwise(0.0).alias(f"{col}_{i}")
                            for i, v in enumerate(levels)])


def sales_dummy_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outlet location tier expanded into one indicator column per level."""
    d = dummy_columns(sales(spark, data_dir), "Outlet_Location_Type")
    return d.select("Item_Identifier", "Outlet_Identifier",
                    *[c for c in d.columns if c.startswith("Outlet_Location_Type_")])


SALES_DUMMY_COLUMNS_SQL = """
SELECT Item_Identifier, Outlet_Identifier,
  CASE WHEN Outlet_Location_Type = 'Tier 1' THEN 1.0 ELSE 0.0 END AS Outlet_Location_Type_0,
  CASE WHEN Outlet_Location_Type = 'Tier 2' THEN 1.0 ELSE 0.0 END AS Outlet_Location_Type_1,
  CASE WHEN Outlet_Location_Type = 'Tier 3' THEN 1.0 ELSE 0.0 END AS Outlet_Location_Type_2
FROM outlet_sales
"""

# Levels of the indicator features of the sales model, in feature order.
FAT_LEVELS = ["Low Fat", "Regular"]
CATEGORY_LEVELS = ["Food", "Non-Consumable", "Drinks"]
LOCATION_LEVELS = ["Tier 1", "Tier 2", "Tier 3"]
SIZE_LEVELS = ["High", "Medium", "Small"]
OUTLET_TYPE_LEVELS = ["Grocery Store", "Supermarket Type1", "Supermarket Type2", "Supermarket Type3"]


def sales_features(cleaned: DataFrame) -> DataFrame:
    """The nineteen engineered regression features as numeric columns ``f0`` … ``f18``."""
    feats = [F.col("weight"), F.col("visibility"), F.col("Item_MRP"),
             (F.lit(MODEL_BASE_YEAR) - F.col("Outlet_Establishment_Year")).cast("double")]
    for col, levels in (("fat", FAT_LEVELS), ("category", CATEGORY_LEVELS), ("Outlet_Location_Type", LOCATION_LEVELS),
                        ("size", SIZE_LEVELS), ("Outlet_Type", OUTLET_TYPE_LEVELS)):
        feats += [F.when(F.col(col) == F.lit(v), 1.0).otherwise(0.0) for v in levels]
    return cleaned.select("*", *[f.cast("double").alias(f"f{i}") for i, f in enumerate(feats)])


FEATURE_COLUMNS = [f"f{i}" for i in range(19)]


def fit_sales_model(cleaned: DataFrame):
    """Ordinary least squares with intercept on the labelled rows (MLlib normal equations)."""
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression
    feats = sales_features(cleaned)
    assembled = VectorAssembler(inputCols=FEATURE_COLUMNS, outputCol="features").transform(feats)
    labelled = assembled.where(F.col("Item_Outlet_Sales").isNotNull())
    unlabelled = assembled.where(F.col("Item_Outlet_Sales").isNull())
    lr = LinearRegression(featuresCol="features", labelCol="Item_Outlet_Sales", solver="normal",
                          regParam=0.0, fitIntercept=True, standardization=False)
    model = lr.fit(labelled)
    return model, labelled, unlabelled


def outlet_sales_regression(spark: SparkSession, data_dir: str, report_path: str | None = None) -> DataFrame:
    """Predicted sales for the rows without sales, from a model fitted on the rows with them.

    The model's training MSE, RMSE and R squared are written to ``report_path``
    (a fresh folder of the shared work area unless given).
    """
    model, _, unlabelled = fit_sales_model(clean_sales(sales(spark, data_dir)))
    s = model.summary
    report = spark.createDataFrame([(s.meanSquaredError, s.rootMeanSquaredError, s.r2)], "mse double, rmse double, r2 double")
    report.coalesce(1).write.json(report_path or work_dir(spark, "outlet_sales_regression_report"))
    return model.transform(unlabelled).select("Item_Identifier", "Outlet_Identifier", "Item_MRP", "prediction")


def regression_metrics(df: DataFrame, prediction: str, label: str) -> DataFrame:
    """n, MSE, RMSE, R² and explained variance of predictions against labels, in one pass."""
    p, y = F.col(prediction), F.col(label)
    one = df.where(y.isNotNull()).agg(
        F.count(F.lit(1)).alias("n"), F.avg((p - y) * (p - y)).alias("mse"), F.avg(y).alias("_ym"),
        F.sum(y * y).alias("_syy"), F.sum(y).alias("_sy"), F.sum(p * p).alias("_spp"), F.sum(p).alias("_sp"),
        F.sum((p - y) * (p - y)).alias("_sse"))
    sst = F.col("_syy") - F.col("_sy") * F.col("_sy") / F.col("n")
    ev = (F.col("_spp") - 2 * F.col("_ym") * F.col("_sp") + F.col("n") * F.col("_ym") * F.col("_ym")) / F.col("n")
    return one.select("n", "mse", F.sqrt("mse").alias("rmse"), (1 - F.col("_sse") / sst).alias("r2"),
                      ev.alias("explained_variance"))
