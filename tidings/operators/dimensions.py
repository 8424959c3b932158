"""Lookup tables: countries, their internet figures and weights, and the
catalog of subscriber and lookup tables.

Lookups are small fixed tables, so their updates are expressed as joins that
return a new snapshot; stored Parquet tables are rewritten, not updated in
place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidings.schemas import TABLE_SCHEMAS

# The seven continents of the gazetteer: code, name and gazetteer id.
CONTINENTS = [
    (1, "AF", "Africa", 6255146),
    (2, "AS", "Asia", 6255147),
    (3, "EU", "Europe", 6255148),
    (4, "NA", "North America", 6255149),
    (5, "OC", "Oceania", 6255151),
    (6, "SA", "South America", 6255150),
    (7, "AN", "Antarctica", 6255152),
]


def update_country_stats(countries: DataFrame, stats: DataFrame,
                         order_col: str = "row_no") -> DataFrame:
    """Merge internet-user figures into the country table by exact code.

    For each code the stats row with the largest ``order_col`` wins (the last
    line of the file), even when its values are NULL. Countries without a
    stats row keep their old values; stats codes without a country add
    nothing. ``max_by`` picks the winner in one partial aggregation, with no
    window or sort.
    """
    latest = (stats.groupBy("country_code")
              .agg(F.max_by(F.struct("users", "rank"), order_col).alias("s"))
              .select("country_code", F.col("s.users").alias("_users"),
                      F.col("s.rank").alias("_rank"), F.lit(True).alias("_matched")))
    joined = countries.join(latest, "country_code", "left")
    matched = F.col("_matched").isNotNull()
    return joined.select(
        *[F.when(matched, F.col("_users")).otherwise(F.col("inet_users")).cast("bigint")
          .alias(c) if c == "inet_users"
          else F.when(matched, F.col("_rank")).otherwise(F.col("inet_rank")).cast("int").alias(c)
          if c == "inet_rank" else F.col(c) for c in countries.columns])


def backfill_alpha3(countries: DataFrame, iso: DataFrame) -> DataFrame:
    """Set every country's alpha-3 code from the ISO table by its alpha-2 code.

    The new value is the single distinct non-NULL alpha-3 code of the ISO
    rows with that alpha-2 code, or NULL when there is none (old values are
    replaced). Two different alpha-3 codes for a country's code make the job
    fail with an error.
    """
    matches = (iso.filter(F.col("alpha3code").isNotNull())
               .groupBy(F.col("alpha2code").alias("country_code"))
               .agg(F.count_distinct("alpha3code").alias("_n"), F.min("alpha3code").alias("_a3")))
    joined = countries.join(matches, "country_code", "left")
    alpha3 = F.when(F.col("_n") > 1,
                    F.raise_error(F.concat(F.lit("conflicting alpha-3 codes for country code "),
                                           F.col("country_code")))) \
        .otherwise(F.col("_a3")).cast("string")
    return joined.select(*[alpha3.alias(c) if c == "alpha3code" else F.col(c)
                           for c in countries.columns])


def country_weights(countries: DataFrame) -> DataFrame:
    """Each country's share of all internet users.

    The total is a scalar subquery over the same table, so no row travels
    through the driver. NULL figures give NULL weights and are left out of the
    total, so the non-NULL weights sum to 1.
    """
    total = countries.agg(F.sum("inet_users").cast("double")).scalar()
    return countries.select("id", "country_code",
                            F.try_divide(F.col("inet_users").cast("double"), total).alias("weight"))


def widen(df: DataFrame, schema: StructType) -> DataFrame:
    """``df`` with every column of ``schema`` it lacks added as NULL, in the
    schema's order, followed by any further columns of ``df``."""
    present = set(df.columns)
    cols = [F.col(f.name) if f.name in present else F.lit(None).cast(f.dataType).alias(f.name)
            for f in schema.fields]
    extra = [c for c in df.columns if c not in set(schema.names)]
    return df.select(*cols, *extra)


def add_columns(spark: SparkSession, table: str, columns: dict[str, str]) -> DataFrame:
    """Widen a stored catalog table by new nullable columns, in place.

    Existing rows read the new columns as NULL; no data file is rewritten.
    """
    spec = ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())
    spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({spec})")
    return spark.table(table)


def create_tables(spark: SparkSession, database: str, location: str,
                  schemas: dict[str, StructType] | None = None) -> list[str]:
    """Declare the subscriber, lookup and gazetteer tables in a catalog
    database whose data lives under ``location``, and the ``userprefs`` view
    of subscribers joined to their preferences. Returns the table names."""
    schemas = schemas or TABLE_SCHEMAS
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
    names = []
    for name, schema in schemas.items():
        qualified = f"{database}.{name}"
        if not spark.catalog.tableExists(qualified):
            spark.catalog.createTable(qualified, path=f"{location}/{name}", source="parquet",
                                      schema=schema)
        names.append(qualified)
    if {"users", "prefs"} <= set(schemas):
        spark.sql(f"""
            CREATE OR REPLACE VIEW {database}.userprefs AS
            SELECT p.usersid, u.fname, u.lname, u.countrycode,
                   p.pref1, p.pref2, p.pref3, p.pref4, p.pref5
            FROM {database}.prefs p JOIN {database}.users u ON p.usersid = u.id""")
    return names


def seed_dimension(spark: SparkSession, rows: list[tuple], schema: StructType) -> DataFrame:
    """A typed lookup from literal rows, such as the continents."""
    return spark.createDataFrame(rows, schema)


def from_seed_rows(rows: DataFrame, table: str) -> DataFrame:
    """The lookup ``table`` from rows of literal text, as a load script lists them.

    Names are trimmed, repeated rows count once, and the gazetteer id becomes
    a number. A lookup is small, so one ordered window numbers its rows.
    """
    listed = (rows.where(F.col("table_name") == table)
              .groupBy("code", F.trim("name").alias("name"), F.col("geonameid").try_cast("bigint").alias("geonameid"))
              .agg(F.min("row_no").alias("row_no")))
    return listed.select(F.row_number().over(Window.orderBy("row_no")).alias("id"), "code", "name", "geonameid")


def continents(spark: SparkSession) -> DataFrame:
    """The continents lookup, seeded from its literal rows."""
    return seed_dimension(spark, CONTINENTS, TABLE_SCHEMAS["continents"])


def cache_lookup(df: DataFrame, name: str) -> DataFrame:
    """Name a lookup for SQL and keep it in executor memory.

    Streams that join against it read it once at start; it is not refreshed
    until ``release_lookup`` lets go of it.
    """
    df = df.cache()
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def release_lookup(spark: SparkSession, name: str) -> None:
    """Free the memory of a cached lookup and drop its name."""
    spark.catalog.uncacheTable(name)
    spark.catalog.dropTempView(name)
