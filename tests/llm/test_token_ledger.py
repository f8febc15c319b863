import base64
import os
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece
import tiktoken
import tokenizers
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from filmloom.llm.token_ledger import (
    Batch,
    TokenLedger,
    count_documents,
    delete_deltas,
    insert_deltas,
    update_deltas,
)
from filmloom.llm.tokenizing import SPLIT_PATTERN, Tokenizer
from tests.comparing import collect_rows
from tests.llm.made_up import EDGE_CASE_DOCUMENTS, make_documents

COUNTS_SCHEMA = "source string, lang string, tokenizer string, n_docs long, n_tokens long, n_bytes long"
TOKENIZER_FILES = ("byte_bpe_50k.tiktoken", "byte_bpe_50k.json", "piece_bpe_32k.model")


@pytest.fixture
def paths():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in TOKENIZER_FILES]


@pytest.fixture
def ledger(spark, tmp_path):
    return TokenLedger(spark, str(tmp_path / "ledger"))


@pytest.fixture
def counts(table):
    return lambda *rows: table(
        [(*keys, "v1", 1, n, 4 * n) for *keys, n in rows], COUNTS_SCHEMA
    )


@pytest.fixture
def ranked(paths):
    lines = map(bytes.split, Path(paths[0]).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def test_token_counts_match_reference_tokenizers(spark, paths, ranked):
    hf_tokenizer = tokenizers.Tokenizer.from_file(paths[1])
    hf_tokenizer.encode_special_tokens = True
    sp_processor = sentencepiece.SentencePieceProcessor(model_file=paths[2])
    encoders = ranked.encode_ordinary, hf_tokenizer.encode, sp_processor.encode

    whitespace_text = "  it's  a \n b  \xa0c  　d   — <|endoftext|> 's 12  "
    rows = [*EDGE_CASE_DOCUMENTS, (1, whitespace_text), (2, " "), (3, "ab" * 20_000)]
    loaded_tokenizers = [Tokenizer.read(spark, path) for path in paths]
    counts_df = count_documents(make_documents(spark, rows), loaded_tokenizers)
    expected = Counter(
        (doc_id, tokenizer.version, len(encode(text or "")))
        for doc_id, text in rows
        for tokenizer, encode in zip(loaded_tokenizers, encoders)
    )
    assert (
        Counter(collect_rows(counts_df, "doc_id", "tokenizer", "n_tokens")) == expected
    )


def test_counts_millions_of_consecutive_whitespace_characters(spark, paths):
    count_tokens = Tokenizer.read(spark, paths[0]).loader()()
    # This vocabulary has a token for two line feeds, but none for two spaces.
    assert list(count_tokens(pa.array([" " * 2_000_000 + "x", "\n" * 2_000_000]))) == [
        2_000_000,
        10**6,
    ]


def test_long_whitespace_runs_match_reference_tokenizer(spark, paths, ranked):
    texts = [
        "\t" + "\n" * 600_000,
        "a" + "\n" * 20_002 + "b" + "\xa0\n" * 9_000 + " c\n\n",
    ]
    count_tokens = Tokenizer.read(spark, paths[0]).loader()()
    assert list(count_tokens(pa.array(texts))) == [
        len(ranked.encode_ordinary(text)) for text in texts
    ]


def test_totals_match_final_documents_after_applying_batches(
    spark, ledger, paths, ranked
):
    draft = [(3, "a draft")]
    final = [(3, "the final text")]
    deleted = [(4, "sent by mistake")]
    batches = [
        Batch(1, added=make_documents(spark, EDGE_CASE_DOCUMENTS + draft + deleted)),
        Batch(
            2, added=make_documents(spark, final), removed=make_documents(spark, draft)
        ),
        Batch(3, removed=make_documents(spark, deleted)),
    ]
    totals_df = ledger.apply(batches * 2, [Tokenizer.read(spark, paths[0])])
    expected = Counter()
    for row in make_documents(spark, EDGE_CASE_DOCUMENTS + final).collect():
        expected[row.source] += len(ranked.encode_ordinary(row.text or ""))
    assert dict(totals_df.select("source", "n_tokens").collect()) == expected


def test_empty_batch_commits_without_adding_totals(spark, ledger, paths):
    empty_df = count_documents(
        make_documents(spark, []), [Tokenizer.read(spark, paths[0])]
    )
    assert ledger.totals().isEmpty() and ledger.commit(insert_deltas(empty_df), 0)
    assert ledger.totals().isEmpty() and ledger.batches() == ["0"]


@pytest.mark.parametrize("order", ["abc", "cabbac"])
def test_commits_are_idempotent_and_order_independent(ledger, counts, order):
    initial_df = counts(
        ("web", "en", 10), ("web", "en", 5), ("news", "de", 7), (None, None, 1)
    )
    batches = {
        "a": insert_deltas(initial_df),
        "b": update_deltas(counts(("web", "en", 5)), counts(("web", "fr", 6))),
        "c": delete_deltas(counts(("news", "de", 7))),
    }
    committed_ids = [
        batch_id for batch_id in order if ledger.commit(batches[batch_id], batch_id)
    ]
    assert committed_ids == ledger.batches() == list(order[:3])
    expected_df = counts((None, None, 1), ("web", "en", 10), ("web", "fr", 6))
    assert collect_rows(ledger.totals()) == collect_rows(expected_df)


def test_failed_commit_has_no_effect_and_can_be_retried(ledger, counts):
    deltas_df = insert_deltas(counts(("web", "en", 10)))
    ledger.commit(deltas_df, 1)
    failing_df = deltas_df.repartition(2).withColumn(
        "n_docs", F.raise_error("made to fail").cast("long")
    )
    with pytest.raises(PySparkException):
        ledger.commit(failing_df, 2)
    assert ledger.batches() == ["1"] and ledger.commit(deltas_df, 2)
    assert collect_rows(ledger.totals(), "n_docs", "n_tokens") == [(2, 20)]


def test_rejects_path_traversal_in_batch_id(ledger, counts):
    with pytest.raises(ValueError, match="batch id"):
        ledger.commit(insert_deltas(counts()), "../elsewhere")
