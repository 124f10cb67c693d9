"""Operators with an exact result, against plain Python over small texts."""

from __future__ import annotations

import random
import re
from collections import Counter
from urllib.parse import unquote, urlparse

import pyarrow as pa
import pyarrow.parquet as parquet
import pytest
import xxhash

from engagekit.llm.decontamination import build_index, contamination, find_passages
from engagekit.llm.simhash import covering_masks, near_duplicates
from engagekit.llm.stages import sampled_texts, stored, text_blocks
from engagekit.llm.substrings import remove_repeated_passages
from engagekit.llm.text_rules import base_measures
from engagekit.llm.urls import Rule, judge_urls
from engagekit.llm.words import BETWEEN_SPACES, joined_by_spaces, split_words

WORD = re.compile("[^\x20\x09-\x0D]+")
TERM = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def invented_texts(n=60, words=40, seed=3):
    """Texts of few different words, so that passages repeat within and between them."""
    draw = random.Random(seed)
    texts = []
    for i in range(n):
        text = [draw.choice("ab Cd é f7 g, h".split()) for _ in range(draw.randrange(words))]
        if texts and i % 3 == 0:
            text += WORD.findall(draw.choice(texts))[:20]
        texts.append(draw.choice([" ", "\n", "  "]).join(text))
    return texts


def table(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_words_are_cut_from_bytes_like_the_pattern():
    texts = [*invented_texts(), None, "", "é", " x"]
    words = joined_by_spaces(split_words(pa.array(texts), BETWEEN_SPACES))
    data, bounds = words.data.tobytes(), words.bounds
    cut = [data[a:b].decode() for a, b in zip(words.starts, words.ends)]
    assert [cut[a:b] for a, b in zip(bounds, bounds[1:])] == [WORD.findall(t or "") for t in texts]


def test_blocks_hold_few_rows_and_bytes():
    texts = ["ab", None, "", "c" * 50, "d", "e", "f"]
    blocks = text_blocks([pa.RecordBatch.from_pydict({"text": pa.array(texts)})], block_bytes=10, block_rows=2)
    assert [b.column("text").to_pylist() for b in blocks] == [["ab", None], [""], ["c" * 50], ["d", "e"], ["f"]]


def test_copies_count_once_in_a_sample(spark):
    docs = table(spark, ["copied text"] * 500 + [f"text {i}" for i in range(1_000)]).select("text")
    assert sampled_texts(docs, 1.0).count() == 1_001
    assert 300 < sampled_texts(docs, 0.4).count() < 500


def test_contamination_equals_a_scan_of_all_windows(spark):
    texts, items = invented_texts(), ["Ab cd É f7 g", "h", "", None, *invented_texts(5, 12, seed=4)]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = {r["doc_id"]: r for r in contamination(table(spark, texts), benchmark, size=4).collect()}
    for doc, text in enumerate(texts):
        words, hit, found = TERM.findall(text.lower()), set(), set()
        for item, query in enumerate(items):
            terms = TERM.findall((query or "").lower())
            for window in {tuple(terms[k:k + 4]) for k in range(max(1, len(terms) - 3))} if terms else ():
                for k in range(len(words) - len(window) + 1):
                    if tuple(words[k:k + len(window)]) == window:
                        hit |= set(range(k, k + len(window)))
                        found.add(str(item))
        assert (got[doc]["n_words"], got[doc]["n_hit"], got[doc]["items"]) == (len(words), len(hit), sorted(found))


def test_postings_of_large_texts_are_read_in_small_parts(spark):
    # Invented texts of 400,000 words each.
    texts = spark.range(12, numPartitions=1).selectExpr("id as doc_id", "repeat('one two three four ', 100000) as text")
    index = build_index(texts)
    files = [parquet.ParquetFile(unquote(urlparse(file).path)).metadata for file in index.inputFiles()]
    groups = [file.row_group(k).num_rows for file in files for k in range(file.num_row_groups)]
    assert sum(groups) == 12 and max(groups) <= 8


def test_near_passages_may_have_moved_words(spark):
    index = build_index(table(spark, ["zero one two extra three four", "one two", "three four"]))
    query = spark.createDataFrame([(1, "one two three four")], "query long, text string")
    assert find_passages(index, query, size=4).count() == 0
    assert {r["segment"] for r in find_passages(index, query, size=4, slop=1).collect()}
    assert {r["row"] for r in find_passages(index, query, size=4, slop=1).collect()} == {0} or \
        find_passages(index, query, size=4, slop=1).select("segment").distinct().count() == 1


def test_repeated_passages_equal_a_scan_of_all_windows(spark):
    texts, size = invented_texts(), 6
    first = {}
    for doc, text in enumerate(texts):
        words = WORD.findall(text)
        for k in range(len(words) - size + 1):
            first.setdefault(tuple(words[k:k + size]), doc)
    got = {r["doc_id"]: r for r in remove_repeated_passages(table(spark, texts), size).collect()}
    for doc, text in enumerate(texts):
        words = WORD.findall(text)
        gone = {i for k in range(len(words) - size + 1) if first[tuple(words[k:k + size])] < doc
                for i in range(k, k + size)}
        assert got[doc]["text"] == " ".join(w for i, w in enumerate(words) if i not in gone)
        assert {i for r in got[doc]["removed"] for i in range(r["start"], r["end"])} == gone
        assert all(a["end"] < b["start"] for a, b in zip(got[doc]["removed"], got[doc]["removed"][1:]))


def test_every_mask_set_leaves_out_any_differing_bits():
    draw = random.Random(1)
    masks = covering_masks(4)
    for _ in range(2_000):
        difference = sum(1 << k for k in draw.sample(range(64), 4))
        assert any(mask & difference == 0 for mask in masks)


@pytest.mark.parametrize("bucket", [2_000, 3])
def test_near_duplicate_groups_equal_all_comparisons(spark, bucket):
    draw = random.Random(2)
    base = [f"w{k}" for k in range(300)]
    texts = ["", "one", "one"]
    for _ in range(60):
        text = list(base)
        for _ in range(draw.randrange(12)):
            text[draw.randrange(300)] = f"v{draw.randrange(9)}"
        texts.append(" ".join(text))
    prints = []
    for text in texts:
        words = WORD.findall(text.lower())
        shingles = [" ".join(words[k:k + 4]) for k in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 4)
                 for i in range(len(texts))]
    got = near_duplicates(table(spark, texts), bucket=bucket).collect()
    assert {r["doc_id"]: (r["bits"] % (1 << 64), r["component_id"]) for r in got} \
        == dict(enumerate(zip(prints, group)))


def test_text_measures_equal_plain_counts(spark):
    texts = [*invented_texts(), "a b", "a b c", "a a a a", "# $\n# $\n \n \n", None]
    for r in base_measures(table(spark, texts)).collect():
        text = texts[r["doc_id"]] or ""
        words = WORD.findall(text)
        windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        times = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if times[w] > 1 for j in range(3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        assert [r[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")] == [
            len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text),
            len(lines) - len(set(lines)), len(repeated)]


def test_url_rules_fit_hosts_subdomains_and_paths(spark):
    rules = [Rule("net", "/", "block"), Rule("example.net", "/en/", "allow")]
    urls = {"http://a.NET/x": ("a.net", "/x", "net/"), "http://m.example.net/en/1?q=1": ("m.example.net", "/en/1", "example.net/en/"),
            "http://badexample.net/en/": ("badexample.net", "/en/", "net/"), "http://a.net": ("a.net", "", None),
            "http://x.org?u=/a": ("x.org", "", None), "x.net/en/": ("", "", None), "": ("", "", None), None: ("", "", None)}
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r["page_id"]: r for r in judge_urls(pages, rules).collect()}
    assert [(got[k]["host"], got[k]["path"], got[k]["rule"]) for k in range(len(urls))] == list(urls.values())
    assert [got[k]["verdict"] for k in range(3)] == ["block", "allow", "block"]
    assert all(r["verdict"] in ("allow", "block") for r in got.values())
    assert judge_urls(pages.limit(0), rules).count() == 0


def test_urls_without_a_rule_are_judged_like_those_with_one(spark):
    # Paths are random, so that only the suffix tells blocked urls from others.
    draw = random.Random(5)
    rules = [Rule("site.com", "/", "block"), Rule("site.org", "/", "allow")]
    urls = [f"http://{host}.{suffix}/{''.join(draw.choices('abcdefgh', k=draw.randrange(5, 30)))}"
            for host, n in (("site", 100), ("page", 500)) for _ in range(n) for suffix in ("com", "org")]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = judge_urls(pages, rules).groupBy("host", "verdict").count().collect()
    assert {(r["host"], r["verdict"]) for r in got} == {("site.com", "block"), ("site.org", "allow"),
                                                        ("page.com", "block"), ("page.org", "allow")}


def test_stored_steps_hand_large_rows_to_tasks_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"size": [batch.nbytes]})

    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(key)
    rows = spark.range(40, numPartitions=1).selectExpr("repeat('x', 1000000) text")
    found = [r["size"] for r in stored(rows.mapInArrow(sizes, "size long"), "sizes").collect()]
    assert sum(found) >= 40_000_000 and max(found) < 12_000_000
    assert spark.conf.get(key) == before
