import os

import pytest

from parcelvoice.llm.tokens import default_tokenizer_file


@pytest.fixture(scope="session")
def tokenizer_file() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("Set TOKENIZER_DIR to the folder of tokenizer files")
    return default_tokenizer_file()
