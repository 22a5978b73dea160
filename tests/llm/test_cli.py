"""End-to-end tests for the corpus CLI commands. The email address is synthetic."""

import os

import pytest

from tallyforge.llm.cli import main
from tallyforge.sources.tables import table_path
from tests.llm.corpus import SCHEMAS, write_corpus

TEXTS = ["the cat sat down", "The cat sat down", "ask ann@example.org"]

EXPECTED_BY_COMMAND = {
    "deduplicate {documents}": ("doc_id", [0, 2]),
    "mask {documents}": ("text", [*TEXTS[:2], "ask [EMAIL]"]),
    "resample {documents} {benchmark} --count 2": ("doc_id < 3", [True] * 2),
    "perplexity {documents} {documents} --order 1": ("n_known", [5, 5, 3]),
    "rate-toxicity {documents} {labels}": ("predicted", [0] * 3),
    "nearest {embeddings} {embeddings} --count 1": ("vec_id", [1, 0]),
    "archive {pages} {folder}; fetch {folder} a.example": ("string(payload)", ["<p>a"]),
    "archive {pages} {folder}; index-crawl {folder}/warc {folder}-again;"
    "fetch {folder}-again b.example --files {folder}/warc": (
        "string(payload)",
        ["<p>b"],
    ),
    "encode {documents} {tokenizers}/byte_bpe_50k.tiktoken": ("n_tokens", [4, 4, 6]),
    "find-leaks {documents} {benchmark}": ("hit_words", [[1, 2], [1, 2], []]),
    "truncate {documents} {tokenizers}/word_bpe_49k.json --budget 2": (
        "concat(text, n_tokens)",
        ["the cat 2", "The cat 2", "ask ann2"],
    ),
}


@pytest.mark.parametrize(
    "commands", EXPECTED_BY_COMMAND, ids=lambda commands: commands.split()[0]
)
def test_commands_write_expected_output(spark, tmp_path, commands):
    data_dir = write_corpus(
        tmp_path,
        documents=enumerate(TEXTS),
        benchmark=[(1, "cat sat")],
        embeddings=[(0, [1.0]), (1, [0.5])],
        pages=[(1, "http://www.a.example/", "<p>a"), (2, "http://b.example/", "<p>b")],
    )
    paths = {name: table_path(data_dir, name) for name in SCHEMAS}
    paths |= {"folder": tmp_path / "archive", "tokenizers": os.environ["TOKENIZER_DIR"]}
    for index, command in enumerate(commands.split(";")):
        output = str(tmp_path / f"result-{index}")
        main([*command.format(**paths).split(), "--output", output])
    column, expected = EXPECTED_BY_COMMAND[commands]
    actual = spark.read.parquet(output).selectExpr(column).collect()
    assert sorted(row[0] for row in actual) == sorted(expected)
