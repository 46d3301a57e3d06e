"""Cross-validated hyperparameter grid search that persists every completed trial to a table."""

import dataclasses
import json
import uuid
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from contextlib import closing
from itertools import product
from typing import Any, NamedTuple

from pyspark.ml import Estimator, Model
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from foldwise.concurrency import map_concurrently
from foldwise.learning.learners import Boosting
from foldwise.learning.rounds import truncate_ensemble
from foldwise.learning.saving import description, rows_stamp
from foldwise.learning.shared_boosting import (
    MAX_JOINT_FITS,
    boost_together,
    can_boost_jointly,
)
from foldwise.learning.training import FOLD_COL
from foldwise.learning.validation import FoldScores, evaluate, fold_sizes
from foldwise.sources.filesystem import exists, write_bytes_atomically
from foldwise.sources.tables import create_small_table
from foldwise.storage import cached, new_scratch_path

# A trial is one candidate evaluated on one fold. ``rows`` holds the fingerprint of the input dataset.
TRIALS_SCHEMA = "rows string, metric string, learner string, parameters map<string, string>, fold int, score double"
# Mean scores that are equal to this many decimal places count as a tie.
_DECIMALS = 12


class Metric(NamedTuple):
    """A ``score`` accepted by ``validation.evaluate``, and the ``name`` under which its trials are stored."""

    name: str
    score: Column | Callable[[DataFrame], float]
    higher_is_better: bool


class Candidate(NamedTuple):
    parameters: dict[str, Any]
    learner: Estimator
    result: FoldScores
    is_best: bool


def with_parameters(learner: Estimator, parameters: Mapping[str, Any]) -> Estimator:
    """Return a copy of a foldwise learner or MLlib estimator with the given parameters overridden."""
    if dataclasses.is_dataclass(learner):
        return dataclasses.replace(learner, **parameters)
    return learner.copy(
        {learner.getParam(name): value for name, value in parameters.items()}
    )


def read_trials(spark: SparkSession, folder: str) -> DataFrame:
    """Read the trials of every search that has written to ``folder``."""
    return (
        spark.read.json(folder, TRIALS_SCHEMA, mode="FAILFAST")
        if exists(spark, folder)
        else create_small_table(spark, [], TRIALS_SCHEMA)
    )


def grid_search(
    learner: Estimator,
    param_grid: Mapping[str, Sequence],
    rows: DataFrame,
    metric: Metric,
    keep_in: str | None = None,
) -> list[Candidate]:
    """Cross-validate every combination in ``param_grid``, with the last parameter varying fastest.

    The candidate with the best mean score is marked as best; ties go to the earliest. Trials are appended to the
    table in ``keep_in`` as they complete, and those already stored for this dataset and metric are skipped. An
    interrupted search therefore resumes, and an extended grid evaluates only its new combinations.

    Boosting candidates that differ only in their number of rounds share one fit, which is truncated for each.
    On large binary classification datasets, these fits also share passes over the data; see :func:`boost_together`.
    """
    spark = rows.sparkSession
    folder = keep_in or new_scratch_path(rows.sparkSession, "trials")
    combinations = [
        dict(zip(param_grid, values)) for values in product(*param_grid.values())
    ]
    learners = [with_parameters(learner, parameters) for parameters in combinations]
    names = list(map(description, learners))
    fold_counts = fold_sizes(rows)
    fingerprint = rows_stamp(rows)
    matches_search = (
        (col("rows") == fingerprint)
        & (col("metric") == metric.name)
        & col("learner").isin(names)
    )
    scores = {
        (trial.learner, trial.fold): trial.score
        for trial in read_trials(spark, folder).filter(matches_search).collect()
    }

    is_boosting = isinstance(learner, Boosting)
    pending_fits = defaultdict(list)
    for (index, name), fold in product(enumerate(names), fold_counts):
        if (name, fold) not in scores:
            fit_name = (
                description(with_parameters(learners[index], {"rounds": 0}))
                if is_boosting
                else name
            )
            pending_fits[fit_name, fold].append(index)

    def get_max_rounds_learner(fit_key: tuple[str, int]) -> Estimator:
        return max(
            (learners[index] for index in pending_fits[fit_key]),
            key=lambda estimator: estimator.rounds if is_boosting else 0,
        )

    def evaluate_and_save(trial: tuple[int, int, Model]) -> None:
        index, fold, model = trial
        scores[names[index], fold] = score = evaluate(
            model, rows.filter(col(FOLD_COL) == fold), metric.score
        )
        record = {
            "learner": names[index],
            "parameters": combinations[index],
            "fold": fold,
            "score": score,
        }
        line = json.dumps(
            {"rows": fingerprint, "metric": metric.name} | record, default=repr
        )
        write_bytes_atomically(
            spark, f"{folder}/{uuid.uuid4().hex}.json", line.encode()
        )

    def run_fit(fit_key: tuple[str, int]) -> None:
        model = get_max_rounds_learner(fit_key).fit(
            rows.filter(col(FOLD_COL) != fit_key[1])
        )
        for index in pending_fits[fit_key]:
            evaluate_and_save(
                (
                    index,
                    fit_key[1],
                    (
                        truncate_ensemble(model, learners[index].rounds)
                        if is_boosting
                        else model
                    ),
                )
            )

    def run_joint_fits(fit_keys: Sequence[tuple[str, int]]) -> None:
        with closing(
            boost_together(
                [(get_max_rounds_learner(key), key[1]) for key in fit_keys], rows
            )
        ) as staged_models:
            for rounds, models in enumerate(staged_models, 1):
                trials = [
                    (index, key[1], model)
                    for key, model in zip(fit_keys, models)
                    for index in pending_fits[key]
                ]
                map_concurrently(
                    spark,
                    evaluate_and_save,
                    [trial for trial in trials if learners[trial[0]].rounds == rounds],
                )

    n_rows = sum(fold_counts.values())
    joint_fits = [
        key
        for key in pending_fits
        if all(
            can_boost_jointly(learners[index], rows, n_rows)
            for index in pending_fits[key]
        )
    ]
    if pending_fits:
        with cached(rows):
            for start in range(0, len(joint_fits), MAX_JOINT_FITS):
                run_joint_fits(joint_fits[start : start + MAX_JOINT_FITS])
            # Grids usually list their most expensive candidates last, so run in reverse to start those first.
            map_concurrently(
                spark,
                run_fit,
                [key for key in reversed(pending_fits) if key not in joint_fits],
            )
    results = [
        FoldScores(
            list(fold_counts),
            list(fold_counts.values()),
            [scores[name, fold] for fold in fold_counts],
        )
        for name in names
    ]
    mean_scores = [round(result.mean, _DECIMALS) for result in results]
    best_index = mean_scores.index(
        max(mean_scores) if metric.higher_is_better else min(mean_scores)
    )
    return [
        Candidate(*fields, index == best_index)
        for index, fields in enumerate(zip(combinations, learners, results))
    ]
