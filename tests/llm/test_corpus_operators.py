"""Corpus operators against brute force on small built rows, odd ones included: nulls, empty and long
texts, repeated rows, an empty table and columns whose names clash with the operators' own."""

import collections
import itertools
import os
import pathlib
import re
import time
import zlib
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from corpus_pipeline import keep_one_of_each_group
from ledgerlens.llm import source_mixing, token_files
from ledgerlens.llm.components import connected_components
from ledgerlens.llm.decontamination import benchmark_matches, remove_contaminated
from ledgerlens.llm.html_extraction import main_text
from ledgerlens.llm.language_id import WordScorer, fit_language_model, language_of
from ledgerlens.llm.ngram_join import near_duplicate_groups, set_bitmaps
from ledgerlens.llm.quality_classifier import fit_quality_model, quality_of
from ledgerlens.llm.quality_rules import CONSISTENCY, LEAST_SPREAD, NAMES, judge_documents, outlier_distances
from ledgerlens.llm.source_mixing import mix_sources, mixing_plan, split_quotas, target_sizes, write_mixture
from ledgerlens.llm.substring_dedup import remove_repeated_windows
from ledgerlens.llm.token_counts import count_tokens
from ledgerlens.session import require_checkpoint_dir

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, node string, row int, doc string"


def prose(seed: int, n: int) -> str:
    return " ".join(f"w{x}" for x in np.random.default_rng(seed).integers(0, 5000, n))


def corpus() -> list[tuple]:
    base = prose(1, 300)
    words = base.split()
    near = " ".join([*words[:100], "changed", *words[101:]])
    far = " ".join(x if i % 12 else "other" for i, x in enumerate(words))
    passage = " ".join(words[40:75])
    texts = [None, "", " \n\t", "one two", "One two", base, base, near, far, prose(2, 80) + "\n" + passage + " end",
             "again " * 70, prose(3, 30000), "É É é x <|endoftext|> tail", passage, *(prose(i, 60) for i in range(10, 40))]
    rows = [(i * 3, text, ["en", "fr", None][i % 3], ["b", "a", None][i % 3], "x", 1, "y") for i, text in enumerate(texts)]
    return [*rows, rows[5], rows[9]]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus(), SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_token_counts(docs, empty, tmp_path):
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=tokenizer("piece_bpe_32k.model"))
    expected = sorted((r[0], len((r[1] or "").encode()), len(model.encode(r[1] or ""))) for r in corpus())
    for _ in range(2):  # the second time all counts come from the cache
        found = count_tokens(docs, tokenizer("piece_bpe_32k.model"), f"{tmp_path}/cache")
        assert sorted(map(tuple, found.collect())) == expected
    stored = docs.sparkSession.read.parquet(f"{tmp_path}/cache")
    assert stored.count() == len({r[1] or "" for r in corpus()})
    assert count_tokens(empty, tokenizer("piece_bpe_32k.model"), f"{tmp_path}/none").count() == 0


@pytest.mark.parametrize("bits", [1, 7, 16, 17])
def test_packed_ids_unpack_anywhere(bits):
    ids = np.random.default_rng(bits).integers(0, 2**bits, 1000).astype("<u4")
    packed = token_files.pack_ids(ids, bits)
    assert len(packed) == -(-1000 * bits // 8)
    for start, end in [(0, 1000), (3, 4), (501, 777), (9, 9)]:
        assert token_files.unpack_ids(packed, bits, start, end).tolist() == ids[start:end].tolist()


def test_small_slices_and_a_full_cache_change_no_ids(monkeypatch):
    texts = pa.array([prose(i, 50) for i in range(20)] + ["", prose(50, 2000), "", "tail"])
    with open(tokenizer("byte_bpe_50k.json"), encoding="utf-8") as file:
        encoder = token_files.PieceEncoder(file.read())
    expected = [encoding.ids for encoding in encoder.tokenizer.encode_batch(texts.to_pylist(), add_special_tokens=False)]
    monkeypatch.setattr(token_files, "SLICE_BYTES", 500)
    monkeypatch.setattr(token_files, "CACHED_PIECES", 100)
    starts = token_files.slice_starts(texts).tolist()
    assert starts[0] == 0 and len(starts) > 10 and token_files.slice_starts(texts[:0]).tolist() == []
    found = []
    for begin, end in zip(starts, [*starts[1:], len(texts)]):
        ids, ends = encoder.encode(texts[begin:end])
        found += [part.tolist() for part in np.split(ids, ends[:-1])]
    assert found == expected


def test_words_are_encoded_once_whatever_marks_follow():
    with open(tokenizer("byte_bpe_50k.json"), encoding="utf-8") as file:
        encoder = token_files.PieceEncoder(file.read())
    encoder.encode(pa.array([f"A word{mark} a word{mark}\n" for mark in [".", ",", ";", "!", "?", ")", "7", "'"]]))
    assert [piece for piece in encoder.known if "word" in piece] == [" word"]


def test_pieces_of_mixed_characters_keep_their_ids():
    with open(tokenizer("byte_bpe_50k.json"), encoding="utf-8") as file:
        encoder = token_files.PieceEncoder(file.read())
    # Made-up strings of characters that tokens may or may not span.
    parts = [*" \n\t\r\x0b\x1c\x7f'.,(-_7²aZéàß»×…中１\x85\xa0\u2003\u3000\u0301", "'s", "'re", "'LL", "  ", " \n", "🙂", "word", "<|endoftext|>"]
    choices = np.random.default_rng(1).integers(0, 3 * len(parts), (4000, 12)) % (len(parts) - 1)
    texts = ["".join(parts[place] for place in row) for row in choices]
    texts += [f"{text}{parts[-1]}{text[::-1]}" for text in texts[:100]]
    ids, ends = encoder.encode(pa.array(texts))
    expected = encoder.tokenizer.encode_batch(texts, add_special_tokens=False)
    assert [part.tolist() for part in np.split(ids, ends[:-1])] == [encoding.ids for encoding in expected]


def test_token_files_round_trip(docs, empty, tmp_path):
    from tokenizers import Tokenizer

    model = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    token_files.write_token_files(docs, tokenizer("byte_bpe_50k.json"), f"{tmp_path}/files")
    at, expected = 0, []
    for doc_id, text, *_ in sorted(corpus(), key=lambda r: (r[0], r[1] or "")):
        ids = [*model.encode(text or "", add_special_tokens=False).ids, 0]
        expected.append((doc_id, at, len(ids), ids))
        at += len(ids)
    spark = docs.sparkSession
    assert sorted(map(tuple, token_files.read_token_ids(spark, f"{tmp_path}/files").collect())) == expected
    sums = {r.start: r.ids_crc32 for r in token_files.read_token_checksums(spark, f"{tmp_path}/files").collect()}
    assert sums == {start: zlib.crc32(np.array(ids, "<u4").tobytes()) for _, start, _, ids in expected}
    token_files.write_token_files(empty, tokenizer("byte_bpe_50k.json"), f"{tmp_path}/none")
    assert token_files.read_token_ids(spark, f"{tmp_path}/none").count() == 0


def test_benchmark_passages(docs, empty):
    spark = docs.sparkSession
    words = prose(1, 300).split()
    items = [(7, " ".join(words[50:70]).upper()), (8, "one, TWO!"), (9, None), (None, "again"), (10, ""), (11, "é x"), (12, "again " * 12)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = docs.select("doc_id", benchmark_matches(benchmark)("text").alias("m")).select("doc_id", "m.*").collect()
    by_id = {r.doc_id: (r.n_words, r.n_hit, r.items) for r in found}
    assert by_id[0] == by_id[3] == (0, 0, [])
    assert by_id[9] == by_id[12] == (2, 2, [8])
    assert by_id[15] == (300, 20, [7])
    assert by_id[30] == (70, 70, [12])
    assert by_id[36][2] == []  # the no-break space belongs to a word
    clean = remove_contaminated(docs, benchmark)
    assert clean.columns == docs.columns
    assert {r.doc_id for r in clean.collect()} == {k for k, v in by_id.items() if not v[1]}
    assert remove_contaminated(empty, benchmark).count() == 0
    assert remove_contaminated(docs, benchmark.limit(0)).count() == docs.count()


@pytest.mark.parametrize("block_bytes", [1, 1 << 20])
def test_longest_match_among_items_with_one_opening(spark, block_bytes):
    opening, rest = prose(60, 10), [prose(seed, 50) for seed in range(61, 66)]
    items = spark.createDataFrame([(i, f"{opening} {text}") for i, text in enumerate(rest)], "item_id long, text string")
    texts = [(i, f"before it {opening} {text} after") for i, text in enumerate(rest)] + [(5, f"{opening} {opening}"), (6, None)]
    match = benchmark_matches(items, block_bytes=block_bytes)
    found = {r.i: r.m for r in spark.createDataFrame(texts, "i int, text string").select("i", match("text").alias("m")).collect()}
    for i in range(5):
        assert (found[i].n_hit, found[i].longest, found[i].items) == (60, 60, [0, 1, 2, 3, 4])
        assert list(map(tuple, found[i].passages)) == [(item, 2, 60 if item == i else 10) for item in range(5)]
    assert (found[5].n_hit, found[5].longest) == (20, 10)
    assert list(map(tuple, found[5].passages)) == [(item, start, 10) for item in range(5) for start in (0, 10)]
    assert found[6].passages == []


def test_benchmark_in_blocks(docs):
    words = prose(1, 300).split()
    items = [(i, " ".join(words[start : start + 15])) for i, start in enumerate([0, 10, 100, 200, 205])]
    spark = docs.sparkSession
    small = spark.createDataFrame(items, "item_id long, text string")
    others = "concat_ws(' ', transform(sequence(1, 150), i -> concat('other', id * 1000 + i)))"
    benchmark = spark.range(100, 10100, 1, 4).selectExpr("id as item_id", f"{others} as text").union(small)
    assert benchmark.agg(F.sum(F.octet_length("text"))).first()[0] > 16 << 20
    found = [
        {r.doc_id: r.m for r in docs.select("doc_id", match("text").alias("m")).collect()}
        for match in (benchmark_matches(small), benchmark_matches(small, block_bytes=100), benchmark_matches(benchmark))
    ]
    assert found[0] == found[1] == found[2]
    assert (found[0][15].n_hit, found[0][15].items) == (25 + 15 + 20, [0, 1, 2, 3, 4])


def test_repeated_windows(docs, empty, tmp_path):
    seen, expected = set(), {}
    for doc_id, text, *_ in sorted({r[:2] for r in corpus()}, key=lambda r: r[0]):
        words = WORDS.findall(text or "")
        removed = set()
        for i in range(len(words) - 19):
            window = tuple(words[i : i + 20])
            if window in seen:
                removed.update(range(i, i + 20))
            seen.add(window)
        expected[doc_id] = (len(words), len(removed), " ".join(w for i, w in enumerate(words) if i not in removed))
    found = remove_repeated_windows(docs, f"{tmp_path}/work").collect()
    assert len(found) == len(corpus())
    assert {r.doc_id: tuple(r[1:]) for r in found} == expected
    assert remove_repeated_windows(empty, f"{tmp_path}/none").count() == 0


def test_near_duplicates(docs, empty, tmp_path):
    sets = {}
    for doc_id, text, *_ in corpus():
        words = WORDS.findall((text or "").replace("O", "o"))
        sets[doc_id] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {doc_id: doc_id for doc_id in sets}
    for _ in range(5):
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = min(group[a], group[b])
    found = near_duplicate_groups(docs, f"{tmp_path}/work").collect()
    assert len(found) == len(corpus())
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {d: (len(s), group[d]) for d, s in sets.items()}
    assert near_duplicate_groups(empty, f"{tmp_path}/none").count() == 0


def test_one_of_each_group_is_kept_whatever_the_ids(spark):
    texts = {name: prose(seed, 100) for seed, name in enumerate(["repeated", "no id", "shared", "clean"], 50)}
    rows = [(1, texts["repeated"]), (1, texts["repeated"]), (None, texts["no id"]), (2, texts["no id"]), (3, texts["no id"] + " end"),
            (4, texts["shared"]), (5, texts["shared"] + " end"), (5, texts["clean"]), (6, None), (6, None)]
    kept = keep_one_of_each_group(spark, spark.createDataFrame(rows, "doc_id long, text string").repartition(3), "")
    assert kept.columns == ["doc_id", "text"]
    found = [(r.text or "none").removesuffix(" end") for r in kept.collect()]
    assert sorted(found) == sorted([*texts.values(), "none", "none"])


def test_keeping_one_of_each_group_leaves_less_than_the_documents_on_disk(spark, tmp_path):
    rows = [(2 * i + copy, prose(i, 200) + " end" * copy) for i in range(2000) for copy in (0, 1)]
    spark.createDataFrame(rows, "doc_id long, text string").write.option("compression", "snappy").parquet(f"{tmp_path}/docs")
    runs = pathlib.Path(urlparse(require_checkpoint_dir(spark)).path, "ledgerlens-runs")
    before = set(runs.rglob("*.parquet"))
    kept = keep_one_of_each_group(spark, spark.read.parquet(f"{tmp_path}/docs"), "")
    assert kept.count() == 2000
    left = sum(file.stat().st_size for file in set(runs.rglob("*.parquet")) - before)
    assert 0 < left < sum(file.stat().st_size for file in tmp_path.rglob("*.parquet"))


def test_near_duplicates_around_the_threshold(spark, tmp_path):
    random, base = np.random.default_rng(5), prose(4, 100).split()
    texts = [" ".join(np.delete(base, random.integers(0, 100, n % 7))) for n in range(150)]
    sets = [{tuple(words[i : i + 5]) for i in range(len(words) - 4)} for words in map(str.split, texts)]
    least = list(range(len(sets)))
    for _ in sets:
        linked = [min(least[j] for j, b in enumerate(sets) if 100 * len(a & b) >= 75 * len(a | b)) for a in sets]
        if linked == least:
            break
        least = linked
    groups = near_duplicate_groups(spark.createDataFrame(enumerate(texts), "doc_id long, text string"), f"{tmp_path}/near")
    assert 1 < len(set(least)) < len(sets)
    assert [row["component_id"] for row in groups.orderBy("doc_id").collect()] == least


def test_bitmaps_differ_in_no_more_bits_than_their_sets():
    random = np.random.default_rng(6)
    sets = [set(random.integers(0, 400, size).tolist()) for size in (0, 1, 50, 300, 300)]
    text = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    bitmaps = set_bitmaps(text, np.array([x for s in sets for x in s], dtype=np.uint64), len(sets))
    for a, first in zip(sets, bitmaps):
        for b, second in zip(sets, bitmaps):
            assert np.bitwise_count((first ^ second).view(np.uint64)).sum() <= len(a ^ b)


def test_components_of_a_chain(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 90), (90, 100), (7, 7), (None, 3)]
    found = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert found == {**{i: 0 for i in range(41)}, 90: 90, 100: 90}


def test_mixture(docs, empty, tmp_path):
    assert target_sizes([100, 100, 100], (3, 1, 2), 1.5, 2.0) == [200.0, pytest.approx(250 / 3), pytest.approx(500 / 3)]
    split = split_quotas(np.array([40, 3, 0]), 5, np.random.default_rng(1))
    assert split.sum(axis=0).tolist() == [40, 3, 0] and set(split.sum(axis=1)) <= {8, 9}
    mixed = [mix_sources(docs, f"{tmp_path}/{i}") for i in range(2)]
    assert mixed[0].columns == docs.columns
    rows = [collections.Counter(map(tuple, frame.collect())) for frame in mixed]
    assert rows[0] == rows[1]
    _, plan = mixing_plan(docs, f"{tmp_path}/plan")
    taken, largest = collections.Counter(), collections.Counter()
    for row, times in rows[0].items():
        size = len(WORDS.findall(row[1] or ""))
        taken[row[3]] += times * size
        largest[row[3]] = max(largest[row[3]], size)
    for row in plan.collect():
        assert row.target - largest[row.source] <= taken[row.source] <= row.target + 1e-6
    assert mix_sources(empty, f"{tmp_path}/none").count() == 0


def test_words_taken_are_those_of_the_written_mixture(docs, empty, tmp_path):
    found = write_mixture(docs, f"{tmp_path}/work").collect()
    written = docs.sparkSession.read.parquet(f"{tmp_path}/work/mixture")
    assert written.select("shard").distinct().count() > 1
    rows = collections.Counter(map(tuple, written.select("row.*").collect()))
    assert rows == collections.Counter(map(tuple, mix_sources(docs, f"{tmp_path}/again").collect()))
    times = collections.Counter(corpus())
    expected = [(r[0], rows[r] // times[r] * len(WORDS.findall(r[1] or ""))) for r in corpus()]
    assert sorted((r.doc_id, r.taken) for r in found) == sorted(expected)
    assert write_mixture(empty, f"{tmp_path}/none").count() == 0


def test_quality_rules(docs, empty, tmp_path):
    found = judge_documents(docs, f"{tmp_path}/work").collect()
    assert len(found) == len(corpus())
    for row in found:
        text = next(r[1] for r in corpus() if r[0] == row.doc_id) or ""
        words = WORDS.findall(text)
        times = collections.Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i in range(len(words) - 2) if times[tuple(words[i : i + 3])] > 1 for k in range(3)}
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        lines = [line for line in text.split("\n") if WORDS.search(line)]
        assert (row.n_symbols, row.n_dup_lines) == (len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)))
        assert row.base_failed == (len(words) < 50 or 2 * len(repeated) > len(words))
        assert not (row.base_failed and row.kept)
    assert judge_documents(empty, f"{tmp_path}/none").count() == 0


@pytest.mark.parametrize("odd_ones_at", [-3.0, 3.0])
def test_distances_are_those_of_the_subset_with_the_least_determinant(spark, odd_ones_at):
    random = np.random.default_rng(4)
    vectors = random.normal(0, 0.3, (13, len(NAMES)))
    # Just over half of the rows lie together, so no other subset of that size comes near their determinant.
    vectors[7:] += odd_ones_at
    schema = "id int, lang string, " + ", ".join(f"{name} double" for name in NAMES)
    rows = [(i, lang, *map(float, row)) for lang in ("en", None) for i, row in enumerate(vectors)]
    found = outlier_distances(spark.createDataFrame(rows, schema).checkpoint(), ["lang"])

    def estimate(subset):
        cov = np.cov(vectors[list(subset)].T, bias=True) * CONSISTENCY + np.diag([x**2 for x in LEAST_SPREAD.values()])
        return np.linalg.det(cov), subset, cov

    _, subset, cov = min((estimate(subset) for subset in itertools.combinations(range(13), 7)), key=lambda e: e[0])
    away = vectors - vectors[list(subset)].mean(axis=0)
    expected = np.einsum("ij,jk,ik->i", away, np.linalg.inv(cov), away)
    for lang in ("en", None):
        got = [r.distance for r in sorted(found.where(F.col("lang").eqNullSafe(lang)).collect())]
        assert got == pytest.approx(expected.tolist())


def test_mixture_of_too_many_sources_to_broadcast(docs, tmp_path, monkeypatch):
    expected = collections.Counter(map(tuple, mix_sources(docs, f"{tmp_path}/few").collect()))
    monkeypatch.setattr(source_mixing, "MOST_BROADCAST_SOURCES", 0)
    assert collections.Counter(map(tuple, mix_sources(docs, f"{tmp_path}/many").collect())) == expected


def test_outlier_is_rejected(spark, tmp_path):
    texts = [prose(i, 100) for i in range(60)] + [" ".join(f"{w}$$$" for w in prose(99, 100).split())]
    rows = spark.createDataFrame([(i, t, "en", None) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string")
    assert [r.doc_id for r in judge_documents(rows, f"{tmp_path}/work").where("not kept").collect()] == [60]


def test_copies_of_an_outlier_are_rejected(spark, tmp_path):
    # Made-up junk: copies of one text full of marks are a third of the group.
    junk = " ".join(f"{w}$$$" for w in prose(99, 100).split())
    rows = [(i, prose(i, 100) if i < 60 else junk, "en", "web") for i in range(90)]
    judged = judge_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"), f"{tmp_path}/work")
    assert sorted(r.doc_id for r in judged.where("not kept").collect()) == list(range(60, 90))


def test_language(spark, empty):
    words = {"en": "the house and street with morning light", "de": "das haus und straße mit morgen licht"}
    random = np.random.default_rng(5)
    texts = [(lang, " ".join(random.choice(own.split(), 20))) for lang, own in words.items() for _ in range(20)]
    model = fit_language_model(spark.createDataFrame([*texts, (None, "x"), ("en", None)], "lang string, text string"))
    asked = ["The MORNING light", "Straßen und Häuser", None, "", "12 !?", "the " * 50000]
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(asked)], "i int, text string")
    found = sorted(frame.select("i", language_of(model)("text").alias("f")).select("i", "f.*").collect())
    assert [r.lang for r in found] == ["en", "de", "und", "und", "und", "en"]
    assert all(0 <= r.score <= 1 for r in found)
    nothing = language_of(fit_language_model(empty))
    assert {r[0] for r in frame.select(nothing("text")["lang"]).collect()} == {"und"}


def test_quality_classifier(spark, empty):
    # Made-up junk: every word carries marks, or the text is one word over and over.
    good = [(prose(i, 40) + "\n" + prose(i + 500, 30), 1) for i in range(60)]
    bad = [(text.replace(" ", "### "), 0) for text, _ in good[:30]]
    model = fit_quality_model(spark.createDataFrame([*good, *bad, (None, 1), ("x", None)], "text string, quality int"))
    asked = [prose(900, 50), " ".join(f"{w}###" for w in prose(901, 50).split()), None, "\n \n"]
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(asked)], "i int, text string")
    scores = [r[1] for r in sorted(frame.select("i", quality_of(model)("text")).collect())]
    assert scores[0] > 0.8 and scores[1] < 0.2 and scores[2:] == [0.0, 0.0]
    untrained = quality_of(fit_quality_model(empty.withColumn("quality", F.lit(1))))
    assert frame.where("i = 0").select(untrained("text")).first()[0] == pytest.approx(0.5)


def test_main_text():
    body = "Long running text that fills a paragraph &amp; goes on for quite some time. " * 3
    page = f"""<html><head><title>T</title><script>if (a</b) "<p>no</p>"</script></head><body><header>Site</header>
      <nav><ul><li><a href=x>Home</a><li><a href=y>News</a></ul></nav><div class="cookie-notice"><p>We use cookies a lot here.</p></div>
      <div id=main><h1>Head<b>line</b></h1><p>{body}<p>Short.<br>Next</p><div class="side-bar ad"><p>Buy</p></div><ul><li>Point</ul></div>
      <div class=comments><p>{body}</p></div><form>Name <input></form><footer>&copy; Us</footer></body></html>"""
    paragraph = " ".join(body.replace("&amp;", "&").split())
    assert main_text(page) == f"Headline\n{paragraph}\nShort. Next\nPoint"
    assert main_text("") == main_text("<p></p>") == main_text("<script>x</script>") == ""
    assert main_text("plain <b>words") == "plain words"


@pytest.mark.parametrize("name", ["page has-sidebar", "content no-sidebar"])
@pytest.mark.parametrize("tag", ["article", "div"])
def test_main_text_in_a_wrapper_named_after_its_surroundings(name, tag):
    body = " ".join(["Long running text that fills a paragraph and goes on for quite some time."] * 4)
    text = f"<{tag}><h1>Head</h1><p>{body}</p><p>{body}</p></{tag}><div class=sidebar><p>Buy</p></div>"
    comments = f"<div class=comments><p>{body}</p></div>"
    for page in (f"<div class='{name}'>{text}</div>", f"<div class='{name}'>{text}{comments}</div>", f"<div class='{name}'>{text}</div>{comments}"):
        assert main_text(f"<html><body><nav>Home</nav>{page}</body></html>") == f"Head\n{body}\n{body}"
    plain = f"<div id=text><h1>Head</h1><p>{body}</p></div>{comments * 30}"
    assert main_text(f"<html><body>{plain}</body></html>") == f"Head\n{body}"


PARAGRAPH = " ".join(["Long running text that fills a paragraph and goes on for quite some time."] * 4)
PARAGRAPHS = f"<p>{PARAGRAPH}</p>" * 8


@pytest.mark.parametrize(
    "page,expected",
    [
        (f"<main><h2>Title</h2><p>Intro</p><div>{PARAGRAPHS}</div><p>Final line</p></main>", "Title Intro * Final line"),
        (f"<div id=content><h2>Title</h2><p>Intro</p><div>{PARAGRAPHS}</div><p>Final</p></div>", "Title Intro * Final"),
        (f"<main><section>{PARAGRAPHS}</section><section><p>End</p></section></main>", "* End"),
        (f"<div class=text><section>{PARAGRAPHS}</section><section><p>End</p></section></div>", "* End"),
        (f"<article><h2 id=search-methods>A</h2>{PARAGRAPHS}<p class=share-price>B</p><section id=related-work>C</section></article>", "A * B C"),
        (f"<article>{PARAGRAPHS}<div class=comments-section><p>{PARAGRAPH}</p></div><div class=ad>Buy</div></article>", "*"),
        (f"<div class=text>{PARAGRAPHS}</div><div class=comment-list><p>{PARAGRAPH}</p></div>", "*"),
    ],
)
def test_main_text_keeps_all_lines_of_the_article(page, expected):
    found = main_text(f"<html><body><nav><a href=/>Home</a></nav>{page}<footer>Us</footer></body></html>")
    assert found.replace("\n".join([PARAGRAPH] * 8), "*").replace("\n", " ") == expected


@pytest.mark.parametrize("part", ["<div>a", "<b class=x>a", "<p>a</i>"])
def test_unclosed_tags_take_time_in_proportion(part):
    began = time.process_time()
    main_text(part * (2_000_000 // len(part)))
    assert time.process_time() - began < 60


def test_language_of_a_text_with_many_new_words(spark):
    letters = np.random.default_rng(1).integers(97, 123, (500_000, 9), dtype=np.uint8)
    text = " ".join(row.tobytes().decode() for row in letters)
    model = fit_language_model(spark.createDataFrame([("the cat and the dog", "en"), ("der hund und die katze", "de")], "text string, lang string"))
    began = time.process_time()
    scorer = WordScorer(model)
    whole = scorer.total(text.split())
    assert time.process_time() - began < 60
    assert np.allclose(whole, sum(WordScorer(model).total(text.split()[i : i + 100_000]) for i in range(0, 500_000, 100_000)))


def test_pipeline_packs_the_mixture_in_its_order(spark, tmp_path):
    rows = [(i, prose(i, 80), ["en", "de"][i % 2], ["a", "b", "c"][i % 3], 1) for i in range(900)]
    rows += [(900, rows[5][1], "en", "a", 1), (901, rows[3][1] + " " + prose(7777, 12), "en", "a", 1), (902, None, "en", "a", 1)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    items = [(1, " ".join(rows[10][1].split()[20:40]))]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).orderBy("start").collect()
    ids = [row.doc_id for row in packed]
    assert {10, 902}.isdisjoint(ids) and len(set(ids)) > 500
    assert not {5, 900} <= set(ids) and not {3, 901} <= set(ids)
    assert [row.start for row in packed] == np.cumsum([0, *(row.n_tokens for row in packed)])[:-1].tolist()
    # Shuffled within shards: neither in the order of the ids nor with copies side by side.
    rising = sum(a < b for a, b in zip(ids, ids[1:])) / len(ids)
    assert 0.4 < rising < 0.6 and sum(a == b for a, b in zip(ids, ids[1:])) < 5
    assert len(ids) > len(set(ids))
