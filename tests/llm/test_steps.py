"""Operators clean up all intermediate tables in the shared folder except those their results read."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import lit

from flowloom.llm import steps
from flowloom.llm.exact_dedup import drop_copies
from flowloom.llm.language.identify import train_language_identifier
from flowloom.llm.minhash.dedup import drop_near_duplicates
from flowloom.llm.mixing import Mixture, mix_sources, named_weights
from flowloom.llm.repeats.substring_dedup import remove_repeated_words
from flowloom.llm.repeats.suffix_dedup import remove_repeated_bytes
from flowloom.session import get_shared_folder
from tests.compare import collect_sorted_rows
from tests.llm.corpus import make_documents, random_text

# Each operator and its expected row count for two identical documents and one near-duplicate.
OPERATORS = {
    "exact_dedup": (drop_copies, 2),
    "minhash_dedup": (drop_near_duplicates, 1),
    "language_id": (lambda docs: train_language_identifier(docs).accepted(docs), 3),
    "source_mix": (
        lambda docs: mix_sources(docs, Mixture(named_weights({}, 1), budget=2)),
        6,
    ),
    "substring_dedup": (remove_repeated_words, 3),
    "suffix_array_dedup": (remove_repeated_bytes, 3),
}


def stored_tables(spark) -> set[Path]:
    return set(Path(urlparse(get_shared_folder(spark)).path).glob("step-*"))


@pytest.mark.parametrize("operator, count", OPERATORS.values(), ids=OPERATORS)
def test_operator_removes_unreferenced_intermediate_tables(spark, operator, count):
    text = random_text(1, 200)
    docs = make_documents(spark, {1: text, 2: text, 3: f"{text} end"})
    tables_before = stored_tables(spark)
    result_df = operator(docs.withColumns({"lang": lit("xx"), "source": lit("web")}))
    referenced_tables = {
        Path(urlparse(file).path).parent for file in result_df.inputFiles()
    }
    assert stored_tables(spark) - tables_before == referenced_tables
    assert len(result_df.collect()) == count


def test_failed_step_removes_intermediate_tables_and_preserves_input(spark):
    @steps.as_one_step
    def double_ids(df):
        return steps.store(df).selectExpr("2 * id AS id")

    @steps.as_one_step
    def run_failing_step(df):
        assert collect_sorted_rows(double_ids(df)) == [(0,), (2,)]
        raise InterruptedError

    input_df = steps.store(spark.range(2))
    tables_before = stored_tables(spark)
    with pytest.raises(InterruptedError):
        run_failing_step(input_df)
    assert stored_tables(spark) == tables_before and collect_sorted_rows(input_df) == [
        (0,),
        (1,),
    ]
