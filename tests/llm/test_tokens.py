"""Byte-level BPE, token counts and token files against the public tokenizer libraries."""

import os
import random
import zlib

import numpy as np
import pytest
import tiktoken
import zstandard
from pyarrow import fs
from tokenizers import Tokenizer

from txnrisk.llm import bpe, byte_bpe, token_counts, token_files

JSON = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
SCHEMA = "doc_id long, text string, n_tokens string, start string"
# Made up to hold white space, scripts and lengths that are awkward to split.
TEXTS = [None, "", " ", "   x", "don't  we'll  ", "a\x85b\x1cc!\x1c!", "12 34　　q\n\n  r", "日本語とemoji\U0001f600",
         "x" * 3000, "one two three " * 700, "a<|endoftext|>  b", "\t\n mixed \r\n lines \n"]


def rows(texts):
    return [(i, t, "clash", None) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def encoder():
    with open(RANKS, "rb") as file:
        return bpe.shared_encoder(file.read())


@pytest.fixture(scope="module")
def reference(encoder):
    return tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=encoder.ranks,
                             special_tokens={})


def test_encoder_equals_library_on_random_texts(encoder, reference):
    rng = random.Random(5)
    alphabet = "aeinst'TH  \n\t.,!0189éñ 　中\x1c\x85"
    for _ in range(800):
        text = "".join(rng.choices(alphabet, k=rng.randrange(60)))
        assert encoder.encode(text) == reference.encode_ordinary(text), repr(text)


def test_library_ids_of_random_texts():
    with open(JSON, "rb") as file:
        own = token_files.LibraryEncoder(file.read())
    rng = random.Random(6)
    for _ in range(800):
        text = "".join(rng.choices("aeinst'TH  \n\t.,-!0189éñ 　中\x1c\x85", k=rng.randrange(60)))
        assert own(text) == own.whole(text), repr(text)


def test_a_word_is_encoded_once_whatever_follows_it():
    text = " thonre, thonre. thonre; thonre) thonre's thonre-5 thonre"  # a made-up word that is no token
    with open(JSON, "rb") as file:
        library = token_files.LibraryEncoder(file.read())
    library(text)
    assert [chunk for chunk in library.chunks if "thonre" in chunk] == [" thonre"]
    assert [chunk for chunk in bpe.WORDS.findall(text) if "thonre" in chunk] == 7 * [" thonre"]


def test_prefix_table_appends_and_edits(encoder):
    table = bpe.PrefixTable(encoder, b"unbeliev")
    table.append(b"ablenesses")
    whole = bpe.PrefixTable(encoder, b"unbelievablenesses")
    assert (table.last, table.count) == (whole.last, whole.count)
    table.replace(2, 9, b"gov")
    again = bpe.PrefixTable(encoder, b"ungov" + b"unbelievablenesses"[9:])
    assert (table.last, table.count) == (again.last, again.count)


def test_an_edit_is_encoded_only_until_the_old_table_fits(encoder, monkeypatch):
    rng = random.Random(3)
    data = "".join(rng.choices("etaoinshrdlu", k=5000)).encode()
    encoded, append = [], bpe.PrefixTable.append
    monkeypatch.setattr(bpe.PrefixTable, "append", lambda self, more: (encoded.append(len(more)), append(self, more)))
    for start, end, new in [(100, 103, b"xyz"), (2000, 2000, b"tion"), (7, 900, b""), (4000, 4010, b"a"), (0, 1, b"")]:
        table = bpe.PrefixTable(encoder, data)
        encoded.clear()
        table.replace(start, end, new)
        assert sum(encoded) < 1000
        data = data[:start] + new + data[end:]
        whole = bpe.PrefixTable(encoder, data)
        assert (table.data, table.last, table.count) == (data, whole.last, whole.count)


def test_text_table_equals_a_new_one_after_every_edit(encoder, reference):
    rng = random.Random(8)
    letters = "aeinst'lr  \n\t.,!09éñ　中\x1c\x85"
    table = bpe.TextPrefixes(encoder, "we'll've  been\n\n there")
    for _ in range(300):
        start = rng.randrange(len(table.text) + 1)
        end = min(len(table.text), start + rng.randrange(12))
        table.replace(start, end, "".join(rng.choices(letters, k=rng.randrange(12))))
        text = table.text
        assert table.counts.tolist() == [len(reference.encode_ordinary(text[:n])) for n in range(len(text) + 1)]
        assert table.ends == bpe.TextPrefixes(encoder, text).ends
    table.replace(0, len(table.text), "")
    assert (table.text, table.count(), table.truncate(3)) == ("", 0, "")


def test_counts_of_all_prefixes_and_truncation(encoder, reference):
    text = "We'll see  two\n\n lines, 2024 times; naïve."
    table = bpe.TextPrefixes(encoder, text[:9])
    table.append(text[9:])
    counts = [len(reference.encode_ordinary(text[:n])) for n in range(len(text) + 1)]
    assert [table.count(n) for n in range(len(text) + 1)] == counts
    for budget in range(counts[-1] + 1):
        assert len(table.truncate(budget)) == max(n for n, c in enumerate(counts) if c <= budget)


def test_encode_and_decode_columns(spark, reference):
    df = spark.createDataFrame(rows(TEXTS) + rows(TEXTS)[:5], SCHEMA)
    found = byte_bpe.decode(byte_bpe.encode(df, RANKS), RANKS).collect()
    assert len(found) == len(TEXTS) + 5
    for row in found:
        text = TEXTS[row["doc_id"]] or ""
        assert row["token_ids"] == reference.encode_ordinary(text)
        assert bytes(row["text_bytes"]) == text.encode()
    assert byte_bpe.encode(df.limit(0), RANKS).count() == 0


def test_decode_null_and_empty_ids(spark, encoder):
    ids = [None, [], encoder.encode("né en 1984"), None, encoder.encode("x"), []]
    table = spark.createDataFrame(list(enumerate(ids)), "doc_id long, token_ids array<int>").coalesce(1)
    texts = {r["doc_id"]: r["text_bytes"] for r in byte_bpe.decode(table, RANKS).collect()}
    assert texts == {0: None, 1: b"", 2: "né en 1984".encode(), 3: None, 4: b"x", 5: b""}
    only_empty = byte_bpe.decode(table.filter("size(token_ids) = 0"), RANKS).collect()
    assert [bytes(r["text_bytes"]) for r in only_empty] == [b"", b""]


def test_token_counts_follow_library_defaults(spark):
    library = Tokenizer.from_file(JSON)
    df = spark.createDataFrame(rows(TEXTS), SCHEMA)
    for row in token_counts.token_counts(df, JSON, budget=1024).collect():
        text = TEXTS[row["doc_id"]] or ""
        expected = len(library.encode(text, add_special_tokens=False).ids)
        assert (row["n_tokens"], row["n_bytes"]) == (expected, len(text.encode()))
        assert row["over_limit"] == (expected > 1024)
        if row["over_limit"]:
            kept = len(library.encode(text[:row["keep_chars"]], add_special_tokens=False).ids)
            assert kept <= 1024 < len(library.encode(text[:row["keep_chars"] + 1],
                                                     add_special_tokens=False).ids)


def test_token_files_round_trip(spark, tmp_path):
    library = Tokenizer.from_file(JSON)
    shuffled = random.Random(1).sample(rows(TEXTS), len(TEXTS)) + [(3, "same id", "", "")]
    df = spark.createDataFrame(shuffled, SCHEMA)
    files = token_files.write_token_files(df, JSON, f"file://{tmp_path}/ids", files=3)
    found = sorted(token_files.read_token_files(files).collect(), key=lambda r: r["start"])
    start, order = 0, sorted(shuffled, key=lambda r: (r[0], r[1] or ""))
    assert len(found) == len(order)
    for row, (doc_id, text, *_) in zip(found, order):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        assert (row["doc_id"], row["start"]) == (doc_id, start)
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids
        start += len(ids)

    path = files.orderBy("ids_before").first()["path"]
    one = token_files.TokenFile(path)
    assert [d for d, _ in one.find(int(one.doc_ids[-1]))][-1] == one.doc_ids[-1]
    with open(fs.FileSystem.from_uri(path)[1], "rb") as file:
        plain = zstandard.ZstdDecompressor().stream_reader(file, read_across_frames=True).read()
    assert zlib.crc32(plain) == zlib.crc32(b"".join(d for _, d in one.read(0, len(one.doc_ids))))


def test_damaged_frame_is_reported(tmp_path):
    path = str(tmp_path / "one.zst")
    token_files.write_file(path, [(1, b"\1\0\0\0" * 50), (2, bytes(range(200)))])
    data = bytearray(open(path, "rb").read())
    last = token_files.TokenFile(path).starts[2]
    data[last - 20] ^= 1
    open(path, "wb").write(data)
    with pytest.raises((ValueError, zstandard.ZstdError)):
        list(token_files.TokenFile(path).read(0, 2))


def test_empty_table_gives_no_files(spark, tmp_path):
    empty = spark.createDataFrame([], SCHEMA)
    files = token_files.write_token_files(empty, JSON, f"file://{tmp_path}/none")
    assert token_files.read_token_files(files).count() == 0
