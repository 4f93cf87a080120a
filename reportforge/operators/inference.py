"""Batched model calls on executors, with staged answers for restarts.

``batch_infer`` sends each prompt to a client built on the executor by a
caller-supplied factory (no default remote client ships with the library).
Calls are made in ``mapInPandas`` so a partition's prompts share one client
and the rate limit can be split across partitions.  Every call yields one row:
the answer, or the error message of a failed call.  Prompts that already have
a successful staged answer are not sent again, and ``infer_in_steps`` stages
answers as they come in.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Protocol

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ANSWER_SCHEMA = "kind string, request_id long, prompt_hash string, model string, response string, error string"


class ModelClient(Protocol):
    model: str

    def invoke(self, prompt: str, temperature: float) -> str: ...


def prompt_hash(model: str) -> F.Column:
    return F.sha2(F.concat(F.lit(model), F.lit("\u0000"), F.col("prompt")), 256)


def split_answered(prompts: DataFrame, model: str, staged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Answers on record for ``prompts`` (``ANSWER_SCHEMA``), and the prompts still to send.

    A request counts as answered when ``staged`` holds a successful answer to the same prompt.
    """
    same = ["kind", "request_id", "prompt_hash"]
    hashed = prompts.withColumn("prompt_hash", prompt_hash(model))
    ok = staged.where(F.col("error").isNull() & F.col("response").isNotNull()).dropDuplicates(same)
    known = ok.join(hashed.select(same), same, "left_semi").select(*[c.split()[0] for c in ANSWER_SCHEMA.split(", ")])
    return known, hashed.join(ok.select(same), same, "left_anti").select(*prompts.columns)


def ask_model(
    prompts: DataFrame, client_factory: Callable[[], ModelClient], model: str, temperature: float = 0.0
) -> DataFrame:
    """One answer or error per prompt (``kind, request_id, prompt``), each from a call of its own."""

    def call(batches):
        client = client_factory()
        for pdf in batches:
            responses, errors = [], []
            for p in pdf["prompt"]:
                try:
                    responses.append(client.invoke(p, temperature=temperature))
                    errors.append(None)
                except Exception as exc:  # a failed call becomes an error row
                    responses.append(None)
                    errors.append(f"{type(exc).__name__}: {exc}")
            yield pd.DataFrame(
                {
                    "kind": pdf["kind"],
                    "request_id": pdf["request_id"],
                    "prompt_hash": pdf["prompt_hash"],
                    "model": model,
                    "response": responses,
                    "error": errors,
                }
            )

    hashed = prompts.withColumn("prompt_hash", prompt_hash(model))
    return hashed.select("kind", "request_id", "prompt", "prompt_hash").mapInPandas(call, ANSWER_SCHEMA)


def batch_infer(
    prompts: DataFrame,
    client_factory: Callable[[], ModelClient],
    model: str,
    staged: DataFrame | None = None,
    temperature: float = 0.0,
) -> DataFrame:
    """One answer or error per prompt (``kind, request_id, prompt``).

    ``staged`` holds earlier answers (``ANSWER_SCHEMA``); a request that has a
    successful one to the same prompt is answered from it.  Requests with equal
    prompts each get their own row.
    """
    if staged is None:
        return ask_model(prompts, client_factory, model, temperature)
    known, todo = split_answered(prompts, model, staged)
    return ask_model(todo, client_factory, model, temperature).unionByName(known)


def infer_in_steps(
    prompts: DataFrame,
    client_factory: Callable[[], ModelClient],
    model: str,
    staged: DataFrame,
    store: str,
    work: str,
    step_prompts: int = 10_000,
) -> DataFrame:
    """As :func:`batch_infer`, with the answers saved while the job runs.

    Prompts are sent in steps of about ``step_prompts``, and each step's answers are written below
    the folder ``store`` before the next begins.  A job that stops half way loses one step at most:
    the next run finds the others in ``store``, which it passes as ``staged``.  The prompts wait
    below the folder ``work``; both folders must be new.
    """
    spark = prompts.sparkSession
    known, todo = split_answered(prompts, model, staged)
    # Known answers are fixed here, since ``staged`` may read the store that is written to.
    known.write.parquet(f"{work}/known")
    todo.write.parquet(f"{work}/todo")
    waiting = spark.read.parquet(f"{work}/todo")
    steps = -(-waiting.count() // step_prompts)
    for i in range(steps):
        # A model call takes far longer than a row takes to move, so every core gets its share.
        part = waiting.where(F.pmod(F.xxhash64("kind", "request_id", "prompt"), F.lit(steps)) == i)
        spread = part.repartition(spark.sparkContext.defaultParallelism)
        ask_model(spread, client_factory, model).write.parquet(f"{store}/step={i}")
    answers = spark.read.schema(ANSWER_SCHEMA).parquet(f"{work}/known")
    return answers.unionByName(spark.read.schema(ANSWER_SCHEMA).parquet(*[f"{store}/step={i}" for i in range(steps)])) if steps else answers
