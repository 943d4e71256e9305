import pytest
from tokenizers import Tokenizer

from siteops.llm.pieces import read_tokenizer
from siteops.llm.tables import TOKENIZER


@pytest.fixture(autouse=True)
def several_partitions(spark):
    """Disable coalescing of small shuffle partitions, which would hide cross-partition bugs."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "3",
    }
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture(scope="session")
def corpus_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def definition():
    return read_tokenizer(TOKENIZER)


@pytest.fixture(scope="session")
def library_ids(definition):
    """Return a reference encoder that converts a whole text to token IDs with ``tokenizers``."""
    tokenizer = Tokenizer.from_str(definition)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
