"""Quality rules, quality scores, chat texts and archives on small made-up rows."""

import gzip
import random

import pytest
from pyspark.sql import functions as F

from ratingscope.llm import archives, chat, compression, quality

CLEAN = " ".join(f"plain{i} word{i}" for i in range(40))


def test_counts_and_verdicts(spark):
    rows = [(1, CLEAN), (2, None), (3, "too short"), (4, "a b c d e f\na b c d e f\na b c d e f"),
            (5, " ".join(f"w{i}##$$" for i in range(60)))] + [(i, f"{CLEAN} tail{i}") for i in range(6, 40)]
    docs = spark.createDataFrame([(i, t, None, "s", "mine") for i, t in rows],
                                 "doc_id long, text string, lang string, source string, quality string")
    judged, verdict = quality.judge(docs)
    found = {r.doc_id: r[verdict] for r in judged.collect()}
    assert [found[i].kept for i in range(1, 7)] == [True, False, False, False, False, True]
    assert (found[4].n_words, found[4].n_dup_lines, found[4].n_repeat_words, found[4].base_failed) == (18, 2, 18, True)
    assert (found[5].n_symbols, found[5].base_failed) == (240, False)
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns and kept.count() == 35
    assert quality.keep_good(docs.limit(0)).count() == 0


def test_one_more_document_moves_no_limit_by_a_step(spark):
    def highest_symbols(size: int) -> float:
        """The upper quartile of a source of `size` documents full of symbols, in a language with few."""
        counts = F.struct(*[F.lit(n).cast("long").alias(c) for c, n in zip(quality.COUNTS, (100, 500, 0, 1, 0, 0))])
        rows = spark.range(2000 + size).select(
            F.lit("en").alias("lang"), F.when(F.col("id") < size, "odd").otherwise("plain").alias("source"),
            counts.withField("n_symbols", F.when(F.col("id") < size, 80).otherwise(0).cast("long")).alias("c"))
        return quality.usual_ranges(rows, "c").where("source = 'odd'").first().symbols_high

    few, below, at, many = [highest_symbols(n) for n in (2, 199, 200, 1000)]
    assert abs(at - below) < 0.01
    assert 0 <= few < 0.05 and at == many == 0.8  # a large group has its own limits


def test_verdicts_equal_a_plain_computation_and_repeat(spark):
    """Quartiles are computed from all values here, so limits may differ by one bucket's width: no text lies that near."""
    import statistics
    dice = random.Random(9)
    rows = []
    for i in range(900):
        lang, source = dice.choice(["en", "de", None]), dice.choice(["a", "a", "a", "b"])
        words = ["".join(dice.choices("abcdefgh", k=dice.randint(2, 7))) for _ in range(dice.choice([5, 60, 60, 90]))]
        if i % 10 == 0:
            words = [w + "##" for w in words] if i % 20 else [w * 9 for w in words]
        rows.append((i, " ".join(words), lang, source))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    judged = [{r.doc_id: r[name] for r in df.repartition(n).collect()} for n in (1, 7)
              for df, name in [quality.judge(docs.repartition(n))]]
    assert judged[0] == judged[1]

    good = [r for r in rows if len(r[1].split()) >= 10]
    rates = {"word_length": lambda w: sum(map(len, w)) / len(w), "symbols": lambda w: sum(x.count("#") for x in w) / len(w)}

    def quartiles(name, chosen):
        values = sorted(rates[name](r[1].split()) for r in chosen)
        return [values[-(-len(values) * q // 4) - 1] for q in (1, 3)], len(values)

    for i, text, lang, source in rows:
        words, kept = text.split(), len(text.split()) >= 10
        for name in rates if kept else ():
            limits = quartiles(name, good)[0]
            for chosen in ([r for r in good if r[2] == lang], [r for r in good if r[2:] == (lang, source)]):
                own, n = quartiles(name, chosen)
                limits = [min(n / 200, 1) * a + (1 - min(n / 200, 1)) * b for a, b in zip(own, limits)]
            _, _, least, allowed = quality.RATES[name]
            spread, counted = 3 * max(limits[1] - limits[0], least), rates[name](words) * len(words)
            kept = kept and counted <= (limits[1] + spread) * len(words) + allowed
            if name == "word_length":
                kept = kept and counted >= (limits[0] - spread) * len(words) - allowed
        assert judged[0][i].kept == kept, (i, text)
    assert statistics.mean(r.kept for r in judged[0].values()) < 0.8


def test_scores_of_held_out_texts_separate_the_labels(spark):
    pick = random.Random(5)
    words = ["".join(pick.choices("aeinrstlo", k=pick.randint(2, 8))) for _ in range(400)]
    rows = [(i, (" " if i % 2 == 0 else "$$ ## ").join(pick.choices(words, k=80))) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = docs.where("doc_id < 300").select("doc_id", (F.col("doc_id") % 2 == 0).cast("int").alias("label"))
    scored = compression.score(docs, compression.learn(docs, labels)).where("doc_id >= 300").collect()
    assert sum((r.score >= 0.5) == (r.doc_id % 2 == 0) for r in scored) >= 95


@pytest.mark.parametrize("label", [None, 0, 1])
def test_scores_without_both_labels_are_undecided(spark, label):
    docs = spark.createDataFrame([(1, "a text"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, label)], "doc_id long, label int")
    assert [r.score for r in compression.score(docs, compression.learn(docs, labels)).collect()] == [0.5, 0.5]


def test_only_the_longest_conversations_are_written(spark):
    turns = [(1, 0, "user", "hi"), (2, 0, "user", "hi"), (2, 1, "assistant", "hello"), (3, 0, "user", "hi"),
             (3, 1, "assistant", "hello"), (4, 0, "user", "hello"), (5, 0, None, None), (None, 0, "user", "lost")]
    found = chat.format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    rows = {r.conv_id: r for r in found.collect()}
    assert rows.keys() == {2, 4, 5}
    assert rows[2].text == "<|user|>\nhi\n<|end|>\n<|assistant|>\nhello\n<|end|>\n"


def arc_file(version: int, pages: list[tuple[int, bytes]]) -> bytes:
    """A made-up ARC file."""
    extra = " 200 - - 0 x.arc" if version == 2 else ""
    about = f"{version} 0 test\nURL IP-address Archive-date\n".encode()
    out = f"filedesc://x.arc 0.0.0.0 20240101000000 text/plain{extra} {len(about)}\n".encode() + about
    for key, payload in pages:
        block = f"HTTP/1.1 200 OK\r\nX-Record-Key: {key}\r\n\r\n".encode() + payload
        out += f"\nhttp://a.example/{key} 192.0.2.1 20240229123456 text/html{extra} {len(block)}\n".encode() + block
    return out


def test_archives_come_back_whole_and_repeats_refer_to_the_first(spark, tmp_path):
    long = b"<p>same page</p>\r\n\r\nWARC/1.1\r\n" * 9 + "é".encode()
    files = [("a", arc_file(1, [(5, long), (6, b"tiny"), (7, b"")])), ("b", gzip.compress(arc_file(2, [(2, long), (8, b"tiny")]))),
             ("c", None), ("d", arc_file(1, [(9, b"cut off")])[:-3])]
    records = archives.convert(spark.createDataFrame(files, "path string, content binary"))
    assert {r.warc_date for r in records.collect()} == {"2024-02-29T12:34:56Z"}
    archives.write_warc(archives.mark_revisits(records), str(tmp_path / "warc"), records_per_file=2)
    back = archives.read_warc(spark, str(tmp_path / "warc"))
    assert {r.record_key: r.payload for r in back.collect()} == {
        2: long, 5: None, 6: b"tiny", 7: b"", 8: b"tiny"}
    found = {r.record_key: (r.payload_bytes, r.record_type, r.refers_to) for r in archives.payload_index(back).collect()}
    assert found == {2: (len(long), "response", None), 5: (len(long), "revisit", 2), 6: (4, "response", None),
                     7: (0, "response", None), 8: (4, "response", None)}


@pytest.mark.parametrize("version", [1, 2])
@pytest.mark.parametrize("old, new", [
    (b"http://a.example/2 192", b"192"), (b"http://a.example/2 ", b"\xff\n"), (b"filedesc://x.arc 0.0.0.0 ", b"filedesc: "),
    (b"text/html", b"text/html 99999999\n")])
def test_records_after_a_damaged_header_are_read(spark, tmp_path, version, old, new):
    """The archive is made up and damaged on purpose."""
    pages = [(key, b"page %d\nof the years 1 2 3 4 5\n" % key * 9) for key in (1, 2, 3, 4)]
    good = arc_file(version, pages)
    at = good.index(old, good.index(b"http://a.example/2") if b"text" in old else 0)
    content = good[:at] + new + good[at + len(old):]
    records = archives.convert(spark.createDataFrame([("a", content), ("b", content)], "path string, content binary"))
    archives.write_warc(archives.mark_revisits(records), str(tmp_path / "warc"))
    back = archives.read_warc(spark, str(tmp_path / "warc")).collect()
    lost = set() if b"filedesc" in old else {2}
    read = [r for r in back if r.warc_type != "unreadable"]
    assert sorted(r.record_key for r in read) == sorted(2 * list({1, 2, 3, 4} - lost))
    assert {r.target_uri for r in read} == {f"http://a.example/{key}" for key in {1, 2, 3, 4} - lost}
    skipped = [r for r in back if r.warc_type == "unreadable"]
    assert len(skipped) == 2 and all(r.payload in content and r.target_uri is None for r in skipped)
    assert all(pages[1][1] in r.payload for r in skipped if lost)
