import random
import re

from emporia.llm import jobs, rules


def measures(text):
    """A plain count of what ``with_measures`` returns."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    seen = {}
    for window in windows:
        seen[window] = seen.get(window, 0) + 1
    covered = {i + k for i, window in enumerate(windows) if seen[window] > 1 for k in range(8)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered),
            sum(c.isupper() for c in text))


def test_measures_match_a_plain_count(spark, odd_docs):
    rng = random.Random(2)
    texts = ["\n", " \t x", "a\r\na\r\n", "É ß 😀 #|", "x y\nx y\n x y\n\nx y"]
    for size in (7, 8, 9, 16, 40, 300):
        words = [rng.choice("abc") * rng.randrange(1, 3) for _ in range(size)]
        texts += [" ".join(words), "\n".join(words + words[:9]), " ".join(words[:8] * 3)]
    docs = spark.createDataFrame([(t, i) for i, t in enumerate(texts)], "text string, n_words int")
    assert {r.text: tuple(r[1:]) for r in rules.with_measures(docs).collect()} == {t: measures(t) for t in texts}
    odd = rules.with_measures(odd_docs)
    assert [tuple(r[-6:]) for r in odd.collect()] == [measures(r.text) for r in odd_docs.collect()]


def made_up_text(rng, kind):
    words = [rng.choice(["river", "morning", "quiet", "walked", "under", "old", "bridge", "and", "sang", "of", "winter"]) for _ in range(60)]
    changed = {"loud": [w.upper() for w in words], "symbols": [w + "***" for w in words], "repeated": words[:10] * 6}
    return " ".join(changed.get(kind, words))


def test_rules_agree_on_bad_texts_without_labels(spark, tmp_path):
    rng = random.Random(5)
    kinds = ["good"] * 17 + ["loud", "symbols", "repeated"]
    rows = [(i, made_up_text(rng, kinds[i % 20]), kinds[i % 20]) for i in range(1000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string")
    found = rules.judge(rules.with_measures(docs)).join(docs.withColumnRenamed("kept", "kind"), "doc_id").collect()
    assert len(found) == 1000 and all(r.kept == (r.kind == "good") == (r.good_probability >= 0.5) for r in found)

    short = [(5000, "too short"), (5001, None), (None, made_up_text(rng, "good"))]
    docs.drop("kept").unionByName(spark.createDataFrame(short, "doc_id long, text string")).write.parquet(str(tmp_path / "documents.parquet"))
    verdicts = {r.doc_id: r for r in jobs.rule_verdicts(spark, str(tmp_path)).collect()}
    assert len(verdicts) == 1003 and verdicts[None].kept and not verdicts[0].base_failed
    assert all(verdicts[i].base_failed and not verdicts[i].kept for i in (5000, 5001, 19))
    assert not verdicts[18].base_failed and not verdicts[18].kept


def test_rules_of_no_texts(spark, odd_docs):
    assert rules.judge(rules.with_measures(odd_docs.limit(0))).count() == 0
    judged = rules.judge(rules.with_measures(odd_docs))
    assert judged.count() == odd_docs.count() and dict(judged.dtypes)["kept"] == "boolean"
