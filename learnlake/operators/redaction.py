"""Remove people's names and email addresses from the free text of open-input submissions."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnlake.operators.joins import broadcast_if_small
from learnlake.session import ship_package

WORD = regex.compile(r"[\p{L}\p{M}]+")
RUN = regex.compile(r"\P{White_Space}+")
# Accents written as characters of their own may follow the letter before the sign.
ADDRESS = regex.compile(r"[\p{L}\p{Nd}]\p{M}*@[\p{L}\p{Nd}]")


def name_key(word: str) -> str:
    """What two spellings of a word share that differ only in case or in how accents are composed."""
    return unicodedata.normalize("NFD", unicodedata.normalize("NFD", word).casefold())


def word_keys(text: str | None) -> list[str]:
    """Distinct keys of the words of a text that have more than one character."""
    words = set(WORD.findall(text or ""))
    return sorted({name_key(w) for w in words if len(unicodedata.normalize("NFC", w)) > 1})


def redact(text: str, names: set[str]) -> tuple[str, int]:
    """The text with addresses and the words whose key is in ``names`` replaced, and the number of replacements."""
    count = 0

    def word(match: regex.Match) -> str:
        nonlocal count
        found = match.group()
        if len(unicodedata.normalize("NFC", found)) < 2 or name_key(found) not in names:
            return found
        count += 1
        return "[name]"

    def run(match: regex.Match) -> str:
        nonlocal count
        if ADDRESS.search(match.group()):
            count += 1
            return "[email]"
        return WORD.sub(word, match.group()) if names else match.group()

    return RUN.sub(run, text), count


def _keys(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for texts in batches:
        yield texts.map(word_keys)


def _redacted(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
    for texts, names in batches:
        rows = [(None, 0) if text is None else redact(text, set() if found is None else set(found))
                for text, found in zip(texts, names)]
        yield pd.DataFrame(rows, columns=["response", "redactions"])


def redact_responses(submissions: DataFrame, users: DataFrame, enrollments: DataFrame) -> DataFrame:
    """Submissions with the names of anyone in their course and all email addresses replaced.

    Each distinct text of a course is split into words, and these are joined with the names of
    the course's people. A text thus travels with the few names that it holds, however many
    people the course has. A null response stays null, with 0 ``redactions``.
    """
    ship_package(submissions.sparkSession)
    keys = F.pandas_udf(_keys, "array<string>")
    redacted = F.pandas_udf(_redacted, "response string, redactions long")
    people = users.join(enrollments.select("course_id", F.col("user_uuid").alias("uuid")).distinct(), "uuid")
    names = (people.select("course_id", F.explode(F.array("first_name", "last_name")).alias("name")).distinct()
             .select("course_id", F.explode(keys("name")).alias("word")).distinct())
    texts = submissions.where("response is not null").select("course_id", "response").distinct()
    named = (texts.select("course_id", "response", F.explode(keys("response")).alias("word"))
             .join(broadcast_if_small(names), ["course_id", "word"])
             .groupBy("course_id", "response").agg(F.collect_set("word").alias("names")))
    columns = [F.col("done.response").alias("response") if c == "response" else F.col(c) for c in submissions.columns]
    return (submissions.join(named, ["course_id", "response"], "left")
            .withColumn("done", redacted("response", "names"))
            .select(*columns, F.col("done.redactions").alias("redactions")))
