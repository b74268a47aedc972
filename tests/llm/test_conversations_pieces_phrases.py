"""Conversation repair, piece encoding and phrase mining against brute force on small built rows."""

import collections
import hashlib
import os
import random
import re

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from ledgerlens.llm import phrases
from ledgerlens.llm.conversation_repair import repair_conversations, repaired_digests, tables
from ledgerlens.llm.phrases import mine_phrases
from ledgerlens.llm.piece_encoding import CharacterMap, decode_ids, encode_texts
from ledgerlens.llm.queries import collocations, document_piece_ids

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def cheapest_edits(messages: list[tuple[str, str]]) -> tuple[int, str]:
    """All repairs of (role initial, fault) messages, tried out one by one; the first of the cheapest."""
    follows = {("", "s"), ("", "u"), ("s", "u"), ("u", "a"), ("a", "u")}
    states = {"": (0, {""})}

    def add(found, state, cost, audits):
        if state not in found or cost < found[state][0]:
            found[state] = (cost, set(audits))
        elif cost == found[state][0]:
            found[state][1].update(audits)

    def with_inserts(states):
        found = {state: (cost, set(audits)) for state, (cost, audits) in states.items()}
        for _ in range(3):
            more = {}
            for state, (cost, audits) in states.items():
                for role in "ua":
                    if (state, role) in follows:
                        add(more, role, cost + 2, {a + "I" for a in audits})
            for state, (cost, audits) in more.items():
                add(found, state, cost, audits)
            states = more
        return found

    for initial, fault in messages:
        after = {}
        for state, (cost, audits) in with_inserts(states).items():
            add(after, state, cost + 3, {a + "D" for a in audits})
            if fault in ("none", "truncated"):
                short = fault == "truncated"
                if (state, initial) in follows:
                    add(after, initial, cost + short, {a + "K" for a in audits})
                for role in "ua":
                    if (state, role) in follows:
                        add(after, role, cost + 2 + short, {a + "R" for a in audits})
        states = after
    ends = [states for state, states in with_inserts(states).items() if state in ("", "a")]
    least = min(cost for cost, _ in ends)
    return least, min(audit for cost, audits in ends for audit in audits if cost == least)


def expected_repair(rows: list[tuple]) -> tuple:
    rows = [(turn, " " if role is None else role, " " if text is None else text) for turn, role, text in rows]
    rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    seen, messages = set(), []
    for _, role, text in rows:
        signs = re.findall(r"[^\x20\x09-\x0D]", text)
        fault = "blank" if not signs else "duplicate" if (role, text) in seen else "none" if signs[-1] in ".!?" else "truncated"
        seen.add((role, text))
        messages.append((role[:1], fault))
    faults = collections.Counter(fault for _, fault in messages)
    turns = [turn for turn, _, _ in rows if turn is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    illegal = sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(messages, messages[1:]))
    cost, audit = cheapest_edits(messages)
    lines, left, last = [], iter(rows), None
    for edit in audit:
        _, role, text = (None, None, "") if edit == "I" else next(left)
        if edit != "D":
            if edit != "K":
                role = "assistant" if last == "u" else "user"
            lines.append(f"{role}:{text}")
            last = role[0]
    digest = hashlib.sha256("\n".join(lines).encode()).hexdigest()
    return gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal, cost, audit, digest


def made_up_turns() -> list[tuple]:
    """Random chats made up for this test: broken roles, blank, cut and repeated messages, null turns."""
    chance = random.Random(5)
    roles = ["user", "assistant", "user", "assistant", "system", "tool", "", None]
    texts = ["Yes.", "No!", "Why?", "cut off", "", " \n", None, "Well. ", "é."]
    rows = []
    for conv in range(120):
        for turn in range(chance.randint(1, 9)):
            turn = None if chance.random() < 0.05 else turn + chance.randint(0, 1)
            rows.append((conv, turn, chance.choice(roles), chance.choice(texts)))
    # One conversation longer than a segment of the tables' rows.
    rows += [(500, turn, ["user", "assistant"][turn % 2], f"Line {turn}.") for turn in range(9000) if turn != 4321]
    return rows


def test_conversation_repair(spark, tmp_path):
    rows = made_up_turns()
    turns = spark.createDataFrame([(*row, 1) for row in rows], "conv_id long, turn long, role string, text string, place int")
    found, edits = repair_conversations(turns.repartition(5), f"{tmp_path}/work")
    got = {row[0]: tuple(row[1:]) for row in found.join(repaired_digests(edits), "conv_id").collect()}
    chats = collections.defaultdict(list)
    for conv, *row in rows:
        chats[conv].append(tuple(row))
    long_chat = chats.pop(500)
    assert {conv: got[conv] for conv in chats} == {conv: expected_repair(chat) for conv, chat in chats.items()}
    # The missing answer is cheapest filled in.
    assert got[500][:6] == (1, 0, 0, 0, 1, 2) and got[500][6].count("K") == len(long_chat)
    assert edits.where("conv_id = 500 and edit = 'I'").count() == 1


def test_segments_join_up_to_the_same_edits():
    chance = random.Random(1)
    for _ in range(200):
        codes = np.array([chance.randrange(16) for _ in range(chance.randint(1, 10))])
        names = [(["s", "u", "a", "?"][c // 4], ["none", "truncated", "blank", "duplicate"][c % 4]) for c in codes]
        for size in (1, 4, 20):
            parts = [codes[i : i + size] for i in range(0, len(codes), size)]
            joined = tables().join_up([tables().summary(part) | {"first": i} for i, part in enumerate(parts)])
            traced = [tables().trace(p, m["state"], m["vector"], m["ends"]) for p, m in zip(parts, joined["segments"])]
            assert (joined["cost"], "".join(traced).upper()) == cheapest_edits(names)


def test_no_conversations(spark, tmp_path):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    found, edits = repair_conversations(none, f"{tmp_path}/work")
    assert found.count() == 0 and repaired_digests(edits).count() == 0


@pytest.mark.parametrize(
    "settings",
    [
        {"rule_name": "nmt_nfkc"},
        {"rule_name": "nmt_nfkc_cf"},
        {"rule_name": "identity"},
        {"rule_name": "nfkc", "remove_extra_whitespaces": False},
        {"rule_name": "nmt_nfkc", "add_dummy_prefix": False},
    ],
)
def test_character_map_normalises_like_the_library(settings):
    library = sentencepiece.SentencePieceNormalizer(**settings)
    own = CharacterMap(library.serialized_normalizer_spec())
    chance = random.Random(2)
    signs = ["a", "B", " ", "  ", "\t", "\n", "ﬁ", "㍿", "é", "é", "ｶﾞ", "𐍈", "　", "\x01", "​", "日", "½"]
    for _ in range(500):
        text = "x" + "".join(chance.choices(signs, k=chance.randint(0, 12)))
        expected, offsets = library.normalize(text, with_offsets=True)
        normal, origin = own.normalise(text.encode())
        assert normal.decode() == expected
        starts = np.cumsum([0, *(len(sign.encode()) for sign in expected)])
        assert [len(text.encode()[: origin[at]].decode()) for at in starts] == offsets


TEXTS = [None, "", " ", "Hello  wörld\n\t日本𐍈 ", "x" * 5000, "▁ <s> </s> <0x0A>", "퟿ á", "long text " * 3000]


def test_piece_encoding(spark):
    model = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    rows = [(i // 2 if i else None, text, 1) for i, text in enumerate([*TEXTS, TEXTS[3]])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids int")
    encoded = encode_texts(docs, MODEL)
    found = encoded.withColumn("decoded", decode_ids(MODEL)("ids")).collect()
    expected = [model.encode(text or "", add_bos=True, add_eos=True) for _, text, _ in rows]
    assert sorted(row.ids for row in found) == sorted(expected)
    for row in found:
        text = next(text or "" for (_, text, _), ids in zip(rows, expected) if ids == row.ids)
        assert row.decoded == model.decode(row.ids)
        assert row.starts[1:] == row.ends[:-1] and row.ends[-1] == len(text.encode())
        for i, start, end in zip(row.ids, row.starts, row.ends):
            if not model.is_control(i) and not model.is_byte(i):
                piece = model.id_to_piece(i).replace("▁", " ").encode()
                assert text.encode()[start:end] in (piece, piece[1:], text.encode()[start:end] if "▁" in text else piece)
    assert encode_texts(docs.where("false"), MODEL).count() == 0


def test_document_piece_ids(spark, tmp_path):
    model = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    expected = set()
    for i, text in enumerate(TEXTS):
        ids = model.encode(text or "", add_bos=True, add_eos=True)
        digests = np.array(ids, dtype="<u4").tobytes(), model.decode(ids).encode()
        expected.add((i, len(ids), *(hashlib.sha256(part).hexdigest() for part in digests)))
    found = document_piece_ids(spark, str(tmp_path))
    assert set(map(tuple, found.collect())) == expected
    # Each Python step of a plan has workers of its own, with a model and batches in memory.
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("MapInArrow") == 1 and "ArrowEvalPython" not in plan


def expected_phrases(rows: list[tuple], least: int, most: int) -> list[tuple]:
    counts = collections.defaultdict(collections.Counter)
    for lang, text in rows:
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda c: c[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            for size in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        frequent = [p for p in f if len(p) > 1 and f[p] >= least]
        covered = {part for p in frequent if len(p) == 3 for part in (p[:2], p[1:]) if 2 * f[p] >= f[part]}
        scored = []
        for p in set(frequent) - covered:
            score, k = min((1000000 * f[p] ** 2 // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        n = sum(count for p, count in f.items() if len(p) == 1)
        best = enumerate(sorted(scored)[:most], 1)
        out += [(lang, rank, p.decode(), -a, left, right, n, -score) for rank, (score, a, p, left, right) in best]
    return sorted(out)


def phrase_rows() -> list[tuple]:
    chance = random.Random(4)
    words = ["New", "new", "york", "city", "of", "the", "über", "a b", "Á", "x"]
    texts = [" ".join(chance.choices(words, k=30)).replace("of the", "of, the\n") for _ in range(60)]
    return [*((chance.choice(["en", "de", None]), text) for text in texts), ("en", None), ("fr", ""), ("en", "und so " * 4000)]


@pytest.mark.parametrize("stretch,tile", [(1 << 22, 10), (100, 1)])
def test_phrases(spark, tmp_path, monkeypatch, stretch, tile):
    rows = phrase_rows()
    docs = spark.createDataFrame([(*row, 7) for row in rows], "lang string, text string, n int")
    monkeypatch.setattr(phrases, "STRETCH_WORDS", stretch)
    monkeypatch.setattr(phrases, "TILE_BITS", tile)
    found = mine_phrases(docs.repartition(3), f"{tmp_path}/work", most_rows=40)
    assert sorted(map(tuple, found.collect())) == expected_phrases(rows, 10, 40)
    assert mine_phrases(docs.where("false"), f"{tmp_path}/none").count() == 0


def test_crowded_tiles_count_like_sparse_ones():
    chance = np.random.default_rng(3)
    left, right = chance.integers(0, 3000, 500_000) ** 2 // 3000, chance.integers(0, 900, 500_000)
    counted = dict(zip(*(zip(*phrases.count_pairs(left, right)[:2]), phrases.count_pairs(left, right)[2])))
    assert counted == collections.Counter(zip(left.tolist(), right.tolist()))


def test_score_is_exact_for_large_counts(spark):
    a, left, right = 987_654_321_012, 999_999_999_989, 999_999_999_877
    row = spark.range(1).select(F.lit(a).alias("a"), F.lit(left).alias("l"), F.lit(right).alias("r"))
    assert row.select(phrases._score("a", "l", "r")).first()[0] == 1000000 * a * a // (left * right)


def test_collocations_of_stored_documents(spark, tmp_path):
    rows = phrase_rows()
    spark.createDataFrame(rows, "lang string, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = collocations(spark, str(tmp_path))
    assert sorted(map(tuple, found.collect())) == expected_phrases(rows, 10, 2000)
