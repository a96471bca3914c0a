"""Token ids equal those of the published libraries, and token files give them back."""

import os
import zlib

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from memberlens.llm import byte_bpe, pieces, token_files

FOLDER = os.environ["TOKENIZER_DIR"]
TEXTS = [None, "", " ", "\n", "  two  spaces\n\n x \t y ", "<|endoftext|> hi", "it's I'LL we've 123 4567 ½ ٣",
         "日本語 テスト　全角  nb", "\U0001f600 é \x1c z\x85q", "a" * 5000, "\nab c", "ab c\n", "ab \ncd",
         "the cat " * 2000, "Zufällige Wörter, größer als sonst."]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(100 - i, t) for i, t in enumerate(TEXTS)], "doc_id bigint, text string")


@pytest.mark.parametrize("batch_ids", [1, byte_bpe.BATCH_IDS])
def test_ids_and_decoded_bytes(docs, monkeypatch, batch_ids):
    monkeypatch.setattr(byte_bpe, "BATCH_IDS", batch_ids)
    with open(os.path.join(FOLDER, byte_bpe.RANK_FILE), "rb") as file:
        ranks = byte_bpe.parse_ranks(file.read())
    published = tiktoken.Encoding("published", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    for r in byte_bpe.tokenized(docs).collect():
        text = TEXTS[100 - r.doc_id] or ""
        assert r.ids == published.encode_ordinary(text), text[:40]
        assert bytes(r.decoded) == text.encode()


def test_one_worker_encodes_and_decodes(docs):
    plan = byte_bpe.tokenized(docs)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("MapInArrow") == 1 and "EvalPython" not in plan


def test_perfect_hash_fills_every_slot_and_knows_its_keys():
    keys = [str(i * i).encode() for i in range(3000)]
    table = byte_bpe.PerfectHash(keys)
    assert sorted(table.slots) == list(range(len(keys)))
    asked = np.array([*keys[:10], b"absent", b""], object)
    assert table.find(asked).tolist() == [*range(10), -1, -1]


def test_token_files_round_trip(spark, docs, scratch):
    path = os.path.join(FOLDER, token_files.TOKENIZER_FILE)
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    with open(path, encoding="utf-8") as file:
        token_files.write_token_files(docs, f"{scratch}/token-files", file.read())
    found = {r.doc_id: r for r in token_files.read_token_files(spark, f"{scratch}/token-files").collect()}
    start = 0
    for i in reversed(range(len(TEXTS))):
        ids = [*tokenizer.encode(TEXTS[i] or "", add_special_tokens=False).ids, token_files.END_ID]
        r = found[100 - i]
        assert (r.start, r.n_tokens, bytes(r.packed)) == (start, len(ids), np.array(ids, "<u4").tobytes())
        start += len(ids)


@pytest.mark.parametrize("ids", [[0], [7] * 5000, [*range(3000)] * 2, np.random.default_rng(1).zipf(1.3, 9000) % 50_000])
def test_groups_round_trip_and_damage_is_noticed(ids):
    ids = np.array(ids, np.uint32)
    coded = token_files.encode_group(ids)
    assert (token_files.decode_group(coded, len(ids)) == ids).all()
    coded.checksums[-1] = zlib.crc32(b"something else")
    with pytest.raises(ValueError):
        token_files.decode_group(coded, len(ids))


def test_memo_tells_all_pieces_apart(monkeypatch):
    """Long words of two letters that some polynomial hashes can't tell apart, and texts longer than a group."""
    monkeypatch.setattr(pieces, "GROUP_BYTES", 3000)
    word = "".join("ab"[i.bit_count() % 2] for i in range(1024))
    mirror = word.translate(str.maketrans("ab", "ba"))
    memo = pieces.PieceMemo(lambda parts: [list(part.encode()) for part in parts])
    given = [word, mirror, "", "a b\nc" * 5000, "x" * 9000, f" {word} {mirror}", "\u00a0 \u3000 end "]
    assert [bytes(ids.tolist()) for ids in memo.ids_of(given)] == [text.encode() for text in given]


def test_words_are_encoded_once_whatever_mark_follows():
    asked: list[str] = []
    memo = pieces.PieceMemo(lambda parts: asked.extend(parts) or [list(part.encode()) for part in parts])
    given = ["a cat, a cat. a cat's cat7 cat", "a reconsideration, a reconsideration! a cat"]
    assert [bytes(ids.tolist()) for ids in memo.ids_of(given)] == [text.encode() for text in given]
    assert sorted(asked) == sorted(["a", " cat", ",", " a", ".", "'s", "7", " reconsideration", "!"])


def test_white_space_at_the_end_of_a_text_stays_whole():
    asked: list[str] = []
    memo = pieces.PieceMemo(lambda parts: asked.extend(parts) or [[0] for _ in parts])
    assert [len(ids) for ids in memo.ids_of(["one  ", "two\n\n", "three"])] == [1, 1, 1]
    assert asked == ["one  ", "two\n\n", "three"]
