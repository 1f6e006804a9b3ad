import pytest
import tiktoken
from pyspark.sql.functions import lit

from tests.llm.samples import CONFLICTING_COLUMNS, DOCUMENTS_SCHEMA, EDGE_CASE_DOCUMENTS
from tillhouse.llm.queries import default_vocabulary


@pytest.fixture(scope="session")
def corpus_dir(samples) -> str:
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def cluttered():
    """Return a function that appends `CONFLICTING_COLUMNS`, each with its name as its value."""
    return lambda df: df.select(
        "*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS)
    )


@pytest.fixture(scope="session")
def odd_docs(frame, cluttered):
    return cluttered(frame(DOCUMENTS_SCHEMA, EDGE_CASE_DOCUMENTS).repartition(3))


@pytest.fixture(scope="session")
def vocabulary():
    return default_vocabulary()


@pytest.fixture(scope="session")
def tiktoken_ids(vocabulary):
    encoding = tiktoken.Encoding(
        "own",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    return lambda text: encoding.encode_ordinary(text or "")
