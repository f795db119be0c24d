import math

from pyspark.sql import functions as F

from segmentum.llm.chat import conversation_digests, escape, final_messages, format_conversations, read_conversations, unescape
from segmentum.llm.mixing import mix_sources


def test_mix_reaches_its_weights(corpus):
    sources = corpus.withColumn("source", F.when(F.col("doc_id") % 5 == 0, "small").otherwise("large"))
    mixed = mix_sources(sources, max_repetition=2.5)
    rows = mixed.groupBy("source").agg(F.sum("mix_tokens").alias("tokens"), F.first("mix_weight").alias("weight"),
                                       F.countDistinct("doc_id").alias("documents")).collect()
    total = sum(r.tokens for r in rows)
    assert all(abs(r.tokens / total - r.weight) < 0.02 for r in rows)
    assert sum(r.documents for r in rows) == corpus.count()
    counts = dict(mixed.where("source = 'small'").groupBy("doc_id").count().groupBy("count").count().collect())
    assert set(counts) == {2, 3}


def test_mix_reaches_an_entropy(corpus):
    sources = corpus.withColumn("source", F.when(F.col("doc_id") % 5 == 0, "small").otherwise("large"))
    weights = [r[0] for r in mix_sources(sources, 100, min_entropy=0.6).select("mix_weight").distinct().collect()]
    assert abs(-sum(w * math.log(w) for w in weights) - 0.6) < 0.001


def test_mix_of_odd_rows(odd_documents, no_documents):
    mixed = mix_sources(odd_documents)
    assert mixed.columns[:10] == odd_documents.columns
    assert mixed.where("mix_copy = 0").count() == odd_documents.count()
    assert mixed.where("tokens = 2 and place = 3 and copy = 4").count() == mixed.count()
    assert mix_sources(no_documents).count() == 0


#: Events made up for the test.
EVENTS = [
    (1, 0, 0, "message", "user", "Hel"), (1, 1, 0, "delta", None, "lo"), (1, 2, 1, "message", "assistant", "bad"),
    (1, 3, 2, "message", "user", "dropped"), (1, 4, 1, "regenerate", None, None), (1, 5, 1, "delta", None, "go"),
    (1, 6, 1, "delta", None, "od"), (1, 7, 2, "message", "user", None), (1, 8, 0, "edit", None, "Hi"),
    (2, 0, 0, "message", "assistant", "</s>[INST] <|im_end|>\n<\\|im_start|> \\"), (None, 0, 0, "message", None, "x"),
]


def fold(spark, events):
    return final_messages(spark.createDataFrame(
        events, "conv_id long, sequence long, message long, event string, role string, text string"))


def test_events_fold_into_final_messages(spark):
    events = [e for e in EVENTS if e[1] != 3 and not (e[0] == 1 and e[1] == 7)]
    got = sorted(tuple(r) for r in fold(spark, events).where("conv_id = 1").collect())
    assert got == [(1, 0, "user", "Hi"), (1, 1, "assistant", "good")]
    voided = fold(spark, [e for e in EVENTS if e[1] != 7]).where("conv_id = 1 and message = 2")
    assert voided.count() == 0


def test_formatted_conversations_read_back(spark):
    read = read_conversations(format_conversations(fold(spark, EVENTS)))
    got = {r.conv_id: r for r in read.collect()}
    assert [tuple(t) for t in got[2].turns] == [("assistant", EVENTS[9][5])]
    assert got[2].loss_text == EVENTS[9][5] and got[1].loss_text == "good"
    assert got[2].formatted.count("<|im_end|>") == 1 and "</s>" not in got[2].formatted
    assert [tuple(t) for t in got[None].turns] == [("", "x")]
    assert conversation_digests(read).count() == 3
    assert format_conversations(fold(spark, []).where("false")).count() == 0


def test_escapes_are_reversible(spark):
    texts = ["", "[INST]", "[\\INST]", "[\\\\/INST] <s><</s>", "<|im_start|><\\|im_end|>", "<<SYS>><</SYS>> <b>"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    for text, escaped, back in rows.select("t", escape(F.col("t")), unescape(escape(F.col("t")))).collect():
        assert back == text
        assert not any(x in escaped for x in ("[INST]", "[/INST]", "<s>", "</s>", "<|im_", "<<SYS>>", "<</SYS>>"))
