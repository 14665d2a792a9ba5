"""Naive Bayes track suggestion based on the words in a project's full title and description.

The model consists of two tables, ``track_prior`` and ``track_word``, with no cap on the number of track names or
the vocabulary size. Common words occur with nearly every track, so joining on words would shuffle one row per
(project, track) pair. Instead, project blocks are cogrouped with track shards, and each (block, shard) tile
returns one row per project.
"""

from datetime import date
from math import ceil

import numpy
import pyarrow
from pyarrow import compute
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    regexp_extract_all,
    when,
    xxhash64,
)

from stageflow.learning.models import DEFAULT_HOLDOUT_START, split_teams
from stageflow.operators.joins import lookup_join
from stageflow.schema import Tables
from stageflow.session import rows_per_task
from stageflow.sources.dataset import open_tables
from stageflow.sources.scratch import materialize, materialize_with_metrics
from stageflow.sources.store import Store
from stageflow.views import select_with_join_key

_SMOOTHING = 0.5
# Target word count for each side of a tile, as a multiple of the rows per task.
_TILE_WORDS = 10
_MIN_BLOCK_PROJECTS = 1_000
_TOP_CANDIDATES = 16
_BRANCHING_FACTOR = 6
# Round costs so that floating-point summation order does not affect tie-breaking.
_COST_DECIMALS = 6


def _words() -> Column:
    text = expr("lower(upper(concat_ws(' ', title, description)))")
    return regexp_extract_all(text, lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def fit_track_model(training: DataFrame) -> Tables:
    """Fit a naive Bayes model that predicts ``track_name`` from ``title`` and ``description``.

    A track's score is the sum of its ``prior``, its ``baseline`` for each in-vocabulary word, and a ``gain`` for
    each word that occurred with it in training.
    """
    occurrences = training.select("track_name", explode(_words()).alias("word"))
    counts = materialize(occurrences.groupBy("track_name", "word").count())
    vocab_size = max(1, counts.select("word").distinct().count())
    totals = counts.groupBy("track_name").agg(expr("sum(count) AS words"))
    track_stats = (
        training.groupBy("track_name").count().join(totals, "track_name", "left")
    )
    baseline = f"-ln(nvl(words, 0) / {_SMOOTHING}D + {vocab_size}) AS baseline"
    return {
        "track_prior": track_stats.selectExpr(
            "track_name", "ln(count) AS prior", baseline
        ),
        "track_word": counts.selectExpr(
            "word", "track_name", f"log1p(count / {_SMOOTHING}D) AS gain"
        ),
    }


def with_suggested_track(projects: DataFrame, model: Tables) -> DataFrame:
    """Add ``suggested_track`` to rows with a unique ``project_id``, a ``title`` and a ``description``.

    The suggestion is the most likely track that shares a word with the project. It falls back to the most frequent
    track, and is null if the model is empty.
    """
    priors = model["track_prior"]
    gains = model["track_word"]
    candidates = _best_tracks_per_shard(
        projects.select("project_id", _words().alias("words")), priors, gains
    )
    best = candidates.groupBy("project_id").agg(
        expr("min(struct(cost, track_name)).track_name AS suggested_track")
    )
    default_track = priors.selectExpr(
        "min(struct(-prior, track_name)).track_name"
    ).first()[0]
    suggested = lookup_join(projects, best, "project_id")
    return suggested.withColumn(
        "suggested_track", coalesce("suggested_track", lit(default_track))
    )


def _best_tracks_per_shard(
    texts: DataFrame, priors: DataFrame, gains: DataFrame
) -> DataFrame:
    """Return the ``track_name`` with the lowest ``cost`` for each project and track shard."""
    spark = texts.sparkSession
    total_words = expr("nvl(sum(size(words)), 0)")
    words_per_tile = _TILE_WORDS * rows_per_task(spark)
    track_words = gains.groupBy("track_name").agg(
        expr("collect_list(struct(word, gain)) AS seen")
    )
    track_words = track_words.selectExpr(
        "track_name", "seen.word AS words", "seen.gain AS gains"
    )
    tracks, track_metrics = materialize_with_metrics(
        priors.join(track_words, "track_name"), words=total_words
    )
    texts, text_metrics = materialize_with_metrics(texts, words=total_words)
    min_blocks = min(
        spark.sparkContext.defaultParallelism,
        text_metrics["count"] // _MIN_BLOCK_PROJECTS,
    )
    num_blocks = max(text_metrics["words"] // words_per_tile + 1, min_blocks)
    num_shards = track_metrics["words"] // words_per_tile + 1

    occurrences = texts.selectExpr("project_id", "explode(words) AS word")
    oov_counts = (
        lookup_join(occurrences, gains.select("word").distinct(), "word", "anti")
        .groupBy("project_id")
        .count()
    )
    texts = lookup_join(
        texts.filter("size(words) > 0"), materialize(oov_counts), "project_id"
    ).selectExpr(
        "project_id",
        "words",
        "size(words) - nvl(count, 0) AS known",
        f"pmod(xxhash64(project_id), {num_blocks}) AS block",
        f"explode(sequence(0L, {num_shards - 1})) AS shard",
    )
    # Replicate the most frequent tracks to every shard so that their scores prune most other candidates early.
    top_tracks = [
        row.track_name
        for row in priors.orderBy(desc("prior")).limit(_TOP_CANDIDATES).collect()
    ]
    shard_ids = when(
        col("track_name").isin(top_tracks), expr(f"sequence(0L, {num_shards - 1})")
    )
    tracks = tracks.withColumn(
        "shard",
        explode(shard_ids.otherwise(array(pmod(xxhash64("track_name"), num_shards)))),
    )
    tracks = tracks.withColumn(
        "block", expr(f"explode(sequence(0L, {num_blocks - 1}))")
    )
    tile_keys = ["block", "shard"]
    texts, tracks = (
        df.repartition(num_blocks * num_shards, *tile_keys).groupBy(*tile_keys)
        for df in (texts, tracks)
    )
    return _find_min_cost_tracks(
        texts, tracks, occurrences.schema["project_id"].dataType.simpleString()
    )


def _find_min_cost_tracks(
    texts: GroupedData, names: GroupedData, id_type: str
) -> DataFrame:
    """Run an exact branch-and-bound search on each tile. The upper bound for a range of tracks is its best prior
    plus its best term for each word; a range is pruned when it cannot reach the project's best score so far.
    """

    def search_tile(projects: pyarrow.Table, model: pyarrow.Table) -> pyarrow.Table:
        model = model.sort_by([("prior", "descending"), ("baseline", "ascending")])
        model_words = compute.list_flatten(
            model["words"].combine_chunks()
        ).dictionary_encode()
        model_word_ids = model_words.indices.to_numpy()
        gain = compute.list_flatten(model["gains"].combine_chunks()).to_numpy()
        prior = model["prior"].to_numpy()
        baseline = model["baseline"].to_numpy()
        known_counts = projects["known"].to_numpy()
        track_sizes = compute.list_value_length(model["words"]).to_numpy()
        offsets = numpy.append(0, track_sizes.cumsum())
        oov_id = len(model_words.dictionary)
        name_rank = compute.rank(model["track_name"].combine_chunks()).to_numpy()
        best_cost = numpy.full(len(projects), numpy.inf)
        best_track = numpy.zeros(len(projects), int)

        def search_range(
            first: int,
            end: int,
            rows: numpy.ndarray,
            sizes: numpy.ndarray,
            word_ids: numpy.ndarray,
        ) -> None:
            span = slice(offsets[first], offsets[end])
            max_baseline = baseline[first:end].max()
            max_gain = numpy.zeros(oov_id + 1)
            numpy.maximum.at(
                max_gain,
                model_word_ids[span],
                gain[span]
                + (baseline[first:end] - max_baseline).repeat(track_sizes[first:end]),
            )
            total_gain = numpy.add.reduceat(max_gain[word_ids], sizes.cumsum() - sizes)
            cost = numpy.round(
                -(prior[first] + known_counts[rows] * max_baseline + total_gain),
                _COST_DECIMALS,
            )
            if end - first == 1:
                wins_tie = (cost == best_cost[rows]) & (
                    name_rank[first] < name_rank[best_track[rows]]
                )
                is_better = (total_gain > 0) & ((cost < best_cost[rows]) | wins_tie)
                best_cost[rows[is_better]], best_track[rows[is_better]] = (
                    cost[is_better],
                    first,
                )
            elif (
                can_improve := cost <= best_cost[rows] + 2 * 10.0**-_COST_DECIMALS
            ).any():
                remaining = (
                    rows[can_improve],
                    sizes[can_improve],
                    word_ids[can_improve.repeat(sizes)],
                )
                step = ceil((end - first) / _BRANCHING_FACTOR)
                for start in range(first, end, step):
                    search_range(start, min(start + step, end), *remaining)

        if len(projects) and len(model):
            word_ids = compute.index_in(
                compute.list_flatten(projects["words"]), model_words.dictionary
            ).fill_null(oov_id)
            sizes = compute.list_value_length(projects["words"]).to_numpy()
            search_range(
                0,
                len(model),
                numpy.arange(len(projects)),
                sizes,
                word_ids.to_numpy().astype(int),
            )
        matched_rows = numpy.flatnonzero(best_cost < numpy.inf)
        project_ids = projects["project_id"].take(matched_rows)
        track_names = model["track_name"].take(best_track[matched_rows])
        return pyarrow.table(
            {
                "project_id": project_ids,
                "cost": best_cost[matched_rows],
                "track_name": track_names,
            }
        )

    return texts.cogroup(names).applyInArrow(
        search_tile, f"project_id {id_type}, cost double, track_name string"
    )


def suggest_project_track(
    tables: Tables, store: Store, holdout_start: date = DEFAULT_HOLDOUT_START
) -> DataFrame:
    """Fit and publish a model on pre-holdout competitions; return suggestions for projects with a description."""
    projects = select_with_join_key(
        tables, "project", "team_id", "title", "description"
    ).filter("description != ''")
    teams = split_teams(tables, holdout_start).filter("track_name IS NOT NULL")
    examples = materialize(lookup_join(projects, teams, "team_id", "inner"))
    model = store.publish(fit_track_model(examples.filter("NOT held_out")))
    return with_suggested_track(examples, model).select(
        "project_id", "held_out", "track_name", "suggested_track"
    )


def run_suggest_project_track(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run track suggestion on the tables in ``data_dir`` and save the model to ``out_dir``."""
    return suggest_project_track(open_tables(spark, data_dir), Store(spark, out_dir))
