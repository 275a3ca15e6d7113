"""Social-profile reports over the people table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfold.functions.fields import conform, parse_fields
from sparkfold.sources.files import read_csv_inferred
from sparkfold.session import scratch_path
from sparkfold.sources.tables import SCHEMAS, read_table

TEEN_SQL = "SELECT id, name, age, friends FROM people WHERE age BETWEEN 13 AND 19"


@dataclass
class PeopleOverview:
    """The parts of a people profile: names, under-21s, ages plus ten, headcount per age."""

    schema: str
    names: DataFrame
    under_21: DataFrame
    age_plus_ten: DataFrame
    count_by_age: DataFrame

    def write(self, path: str) -> None:
        """Print the schema and write the three listings, all rows, as Parquet under ``path``."""
        print(self.schema)
        for name in ("names", "under_21", "age_plus_ten"):
            getattr(self, name).write.parquet(f"{path}/{name}")


def profile_people(people: DataFrame) -> PeopleOverview:
    """Build the profile views of a people table (lazily; nothing runs here)."""
    return PeopleOverview(
        schema=people.schema.treeString(),
        names=people.select("name"),
        under_21=people.filter(F.col("age") < 21),
        age_plus_ten=people.select("name", (F.col("age") + 10).alias("age_plus_ten")),
        count_by_age=people.groupBy("age").agg(F.count(F.lit(1)).alias("n")))


def people_overview(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Headcount per age (NULL is a group).

    Also prints the schema and writes the listings of names, people under 21 and
    ages plus ten to ``out``, by default a new folder under the checkpoint folder.
    """
    overview = profile_people(read_table(spark, folder, "people"))
    overview.write(out or scratch_path(spark, "people-overview"))
    return overview.count_by_age


def teen_people_sql(spark: SparkSession, folder: str, view: str = "people") -> DataFrame:
    """People aged 13 to 19, selected by SQL text over a registered view."""
    read_table(spark, folder, "people").createOrReplaceTempView(view)
    return spark.sql(TEEN_SQL.replace("FROM people", f"FROM {view}"))


def teens_from_csv(spark: SparkSession, csv_path: str, view: str = "people_csv",
                   null_value: str | None = None) -> DataFrame:
    """Teenagers from a headered CSV: types inferred, bound to the people schema, SQL over a view."""
    people = conform(read_csv_inferred(spark, csv_path, null_value=null_value), SCHEMAS["people"],
                     lenient=True)
    people.createOrReplaceTempView(view)
    return spark.sql(TEEN_SQL.replace("FROM people", f"FROM {view}"))


def load_profile_lines(lines: DataFrame, out: str) -> DataFrame:
    """Typed people from raw ``id,name,age,friends`` lines in column ``value``.

    A line is loaded if it has exactly four fields, an integer first and an integer or
    nothing third and fourth. All others go unchanged to ``out/set-aside``.
    """
    parts = F.split("value", ",", -1)
    numbers = [F.get(parts, k) for k in (0, 2, 3)]
    usable = (F.size(parts) == 4) & numbers[0].try_cast("bigint").isNotNull()
    for text, kind in zip(numbers, ("bigint", "int", "int"), strict=True):
        usable &= (text.rlike(r"^[+-]?[0-9]+\z") & text.try_cast(kind).isNotNull()) | (text == "")
    usable = F.coalesce(usable, F.lit(False))
    lines.filter(~usable).select("value").write.parquet(f"{out}/set-aside")
    return parse_fields(lines.filter(usable), ",", {0: ("id", "bigint"), 1: ("name", "string"), 2: ("age", "int"), 3: ("friends", "int")})


def friends_by_age(spark: SparkSession, folder: str) -> DataFrame:
    """Mean friends per non-NULL age."""
    people = read_table(spark, folder, "people").filter(F.col("age").isNotNull())
    return people.groupBy("age").agg(F.avg("friends").alias("avg_friends"))


def friends_by_age_truncated(spark: SparkSession, folder: str) -> DataFrame:
    """Sum, count and truncating integer mean of friends per age."""
    people = read_table(spark, folder, "people").filter(
        F.col("age").isNotNull() & F.col("friends").isNotNull())
    agg = people.groupBy("age").agg(F.sum("friends").cast("bigint").alias("total_friends"),
                                    F.count(F.lit(1)).alias("n_people"))
    return agg.withColumn("avg_friends", F.expr("total_friends div n_people"))


PEOPLE_OVERVIEW_SQL = "SELECT age, count(*)::BIGINT AS n FROM people GROUP BY age"
TEEN_PEOPLE_SQL_SQL = TEEN_SQL
FRIENDS_BY_AGE_SQL = """
SELECT age, avg(friends)::DOUBLE AS avg_friends FROM people WHERE age IS NOT NULL GROUP BY age
"""
FRIENDS_BY_AGE_TRUNCATED_SQL = """
SELECT age, sum(friends)::BIGINT AS total_friends, count(*)::BIGINT AS n_people,
       (sum(friends)::BIGINT // count(*))::BIGINT AS avg_friends
FROM people WHERE age IS NOT NULL AND friends IS NOT NULL GROUP BY age
"""
