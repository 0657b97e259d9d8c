"""Token files read back and compared with the tokenizer's own ids."""

import os
import random
import tempfile

import numpy as np
import pytest
from tokenizers import Tokenizer

from parcelwise.llm.token_files import read_tokens, write_tokens

TEXTS = [None, "", " \n ", "One", "one", "Don't STOP, it's 3.14!", "é ß 漢字 🙂 é naïve", "<|endoftext|> <|EndOfText|>", "word " * 20_000]


@pytest.fixture
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def stored(spark, rows, tokenizer, **options):
    path = tempfile.mkdtemp(prefix="run-tokens-", dir="/tmp") + "/tokens"
    docs = spark.createDataFrame(rows, "doc_id long, text string, part string, n_tokens int").repartition(3)
    write_tokens(docs, path, tokenizer, **options)
    return path


@pytest.mark.parametrize("closing", [2, 70_000])
def test_ids_come_back(spark, tokenizer, closing):
    rng = random.Random(7)
    texts = TEXTS + [" ".join(rng.choices(["the", "parcel", "was", "Delivered", "late,"], k=rng.randrange(90))) for _ in range(300)]
    rows = [(3 * i - 50, t, "x", 1) for i, t in enumerate(texts)] + [(None, "no id", "x", 1), (1, "same id", "x", 1), (1, "same id", "x", 1)]
    path = stored(spark, rows, tokenizer, closing=closing)
    got = sorted(read_tokens(spark, path).collect(), key=lambda r: r.start)
    whole = Tokenizer.from_file(tokenizer)
    expected = sorted((-10**9 if i is None else i, whole.encode(t or "", add_special_tokens=False).ids + [closing]) for i, t, _, _ in rows)
    found = [(-10**9 if r.doc_id is None else r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in got]
    assert [i for i, _ in found] == [i for i, _ in expected] and sorted(found) == expected
    assert [r.start for r in got] == np.cumsum([0] + [r.n_tokens for r in got])[:-1].tolist()
    some = {r.doc_id: r for r in read_tokens(spark, path, [-50, 1, 4, 5]).collect()}
    assert some.keys() == {-50, 1, 4} and all(r in got for r in some.values())


def test_tokens_of_nothing(spark, tokenizer):
    assert read_tokens(spark, stored(spark, [], tokenizer)).count() == 0


def test_another_dictionary_is_refused(spark, tokenizer):
    one, other = (stored(spark, [(i, f"{w} {i}", "x", 1) for i in range(50)], tokenizer) for w in ("parcel", "letter"))
    mixed = tempfile.mkdtemp(prefix="run-tokens-", dir="/tmp")
    for name, source in (("dictionary", one), ("blocks", other), ("parts", other)):
        spark.read.parquet(f"{source}/{name}").write.parquet(f"{mixed}/{name}")
    with pytest.raises(Exception, match="another dictionary"):
        read_tokens(spark, mixed).collect()
