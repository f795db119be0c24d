import pytest

LONG = " ".join(f"word{i % 977} of the{i}" for i in range(30_000))
STORY = " ".join(f"stone{i} and river{i * 7 % 50}" for i in range(60))


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Rows made up for tests: nulls, repeated rows, ties, long and empty texts,
    and columns whose names operators use inside."""
    texts = {1: STORY, 2: STORY.upper(), 3: STORY + " end", 4: None, 5: "", 6: " \n ", 7: LONG, 8: "one", 9: "One",
             10: "123 456", 11: "  uneven   spaces \t here ", 12: "a <|endoftext|> b", 13: "né à l’été 日本"}
    rows = [(i, t, "en" if i % 2 else None, "a" if i < 9 else None, 1, 2, 3, 4, "x", "y") for i, t in texts.items()]
    rows += [rows[0], (None, "no id", None, "b", 1, 2, 3, 4, "x", "y")]
    return spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, `group` int, tokens int, place int, copy int, "
              "digest string, content string").repartition(3)


@pytest.fixture(scope="session")
def no_documents(odd_documents):
    return odd_documents.where("false")


@pytest.fixture(scope="session")
def corpus(spark, small):
    return spark.read.parquet(f"{small}/documents.parquet")
