import os

import pytest
import sentencepiece

from patchfirst.llm.queries import load_tokenizer

pytest.register_assert_rewrite("tests.llm.corpus")


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def tokenizer(spark):
    return load_tokenizer(spark)


@pytest.fixture(scope="session")
def library() -> sentencepiece.SentencePieceProcessor:
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return sentencepiece.SentencePieceProcessor(model_file=model_file)
