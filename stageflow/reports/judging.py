"""Judging reports: score agreement between judges and conflicts of interest."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, expr

from stageflow.functions.exact import mean
from stageflow.operators.joins import lookup_join, union_by_name
from stageflow.schema import Tables
from stageflow.sources.dataset import open_tables
from stageflow.views import final_scores, select_with_join_key, people_with_email


def judge_agreement(tables: Tables) -> DataFrame:
    """Measure how often and by how much each judge's final scores deviate from the mean of their co-judges."""
    scores = final_scores(tables)
    panel_stats = scores.groupBy("project_id").agg(
        expr("count(*) AS panel"), expr("sum(score) AS panel_total")
    )
    # `lead` is the deviation from the co-judges' mean times their count, which keeps the sign and avoids a division.
    deviations = lookup_join(scores, panel_stats, "project_id").selectExpr(
        "*", "score * panel - panel_total AS lead"
    )
    return deviations.groupBy("judge_id").agg(
        expr("count(*) AS evaluations"),
        mean("sum(score)", "count(*)").alias("mean_score"),
        expr("count_if(panel > 1) AS compared"),
        expr("count_if(lead > 0) AS above"),
        expr("count_if(lead < 0) AS below"),
        avg(mean("abs(lead)", "panel - 1")).alias("mean_abs_gap"),
    )


def judge_conflicts(tables: Tables) -> DataFrame:
    """Find evaluations whose judge, matched by email, is also a mentor or member of the evaluated team."""
    judges = people_with_email(tables, "judge")
    judge_emails = judges.select("person").distinct()

    def find_affiliations(table: str, link_table: str, relation: str) -> DataFrame:
        matched_people = lookup_join(
            people_with_email(tables, table), judge_emails, "person", "semi"
        ).distinct()
        team_links = lookup_join(
            tables[link_table].select("team_id", f"{table}_id"),
            matched_people,
            f"{table}_id",
            "inner",
        )
        return team_links.withColumnRenamed(f"{table}_id", relation)

    affiliations = (
        union_by_name(
            [
                find_affiliations("mentor", "team_mentor", "mentor"),
                find_affiliations("participant", "team_participant", "member"),
            ]
        )
        .groupBy("team_id", "person")
        .agg(expr("min(mentor) AS mentor"), expr("min(member) AS member"))
    )
    evaluations = lookup_join(
        select_with_join_key(tables, "evaluation", "judge_id", "project_id"),
        judges,
        "judge_id",
        "inner",
    )
    evaluations = lookup_join(
        evaluations,
        select_with_join_key(tables, "project", "team_id"),
        "project_id",
        "inner",
    )
    return (
        lookup_join(evaluations, affiliations, ["team_id", "person"], "inner")
        .unpivot(
            ["evaluation_id", "judge_id", "project_id"],
            ["mentor", "member"],
            "relation",
            "person_id",
        )
        .filter("person_id IS NOT NULL")
        .select("evaluation_id", "relation", "judge_id", "project_id", "person_id")
        .distinct()
    )


def run_judge_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each judge's scores with those of their co-judges for the tables in ``data_dir``."""
    return judge_agreement(open_tables(spark, data_dir))


def run_judge_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find evaluations with a conflict of interest for the tables in ``data_dir``."""
    return judge_conflicts(open_tables(spark, data_dir))
