"""Where the sample tables lie."""

import os


def data_root(scale: str) -> str:
    """The folder of one sample under ``TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)
