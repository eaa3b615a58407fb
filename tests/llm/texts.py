"""Test data builders for the corpus tests. All texts, chats and addresses in these tests are synthetic."""

import re

from tests.support import frame

DOCUMENTS = "doc_id long, text string, source string"


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_words(text):
    return [word.encode().lower().decode() for word in split_words(text)]


def random_words(rng, count, vocabulary=50_000):
    """Return a list of ``count`` random words."""
    return [f"w{rng.randrange(vocabulary)}é" for _ in range(count)]


def replace_random_words(rng, words, num_replacements):
    """Return a copy of ``words`` with new words at ``num_replacements`` random positions."""
    edited = list(words)
    for pos in rng.sample(range(len(edited)), num_replacements):
        edited[pos] = f"x{rng.getrandbits(40)}"
    return edited


def make_documents_df(spark, texts, num_partitions=3):
    """Build a documents DataFrame with ids starting at 0. Each text may be a string or a list of words."""
    rows = [
        (doc_id, " ".join(text) if isinstance(text, list) else text)
        for doc_id, text in enumerate(texts)
    ]
    return frame(spark, rows, DOCUMENTS).repartition(num_partitions)


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def assert_runs_in_jvm(df):
    assert not re.search("Python|Pandas|InArrow|ArrowEval", get_executed_plan(df))
