import numpy as np
import pytest

from tests.llm.support import with_conflicting_columns
from tests.support import frame, collect_tuples
from tillhouse.llm.token_counts import count_tokens, list_token_files

FILES_SCHEMA = "path string, length long"
SEPARATOR_TOKEN_ID = 0x0100


def reference_document_spans(tokens):
    start = 0
    for index, token in enumerate(tokens):
        if token == SEPARATOR_TOKEN_ID:
            yield start, index - start, True
            start = index + 1
    if start < len(tokens):
        yield start, len(tokens) - start, False


@pytest.mark.parametrize(
    "dtype, block_tokens", [("<u2", 3), (">u4", 64), ("<u2", 1 << 21)]
)
def test_document_spans_are_merged_across_blocks(spark, tmp_path, dtype, block_tokens):
    files = {
        # Adjacent tokens 0 and 1 contain the separator's byte pattern at an unaligned offset.
        "mixed.bin": np.random.default_rng(1)
        .choice([0, 1, 7, SEPARATOR_TOKEN_ID], 3300, p=[0.4, 0.4, 0.1, 0.1])
        .tolist(),
        "long.bin": [5] * 200 + [SEPARATOR_TOKEN_ID],
        "open end.bin": [SEPARATOR_TOKEN_ID, SEPARATOR_TOKEN_ID, 5, 5, 5, 5],
        "no-separator.bin": [5] * 7,
        "empty.bin": [],
    }
    for name, tokens in files.items():
        np.array(tokens, dtype).tofile(tmp_path / name)
    actual = collect_tuples(
        count_tokens(
            list_token_files(spark, str(tmp_path)),
            SEPARATOR_TOKEN_ID,
            dtype,
            block_tokens,
        )
    )
    expected = [
        (name, n, *span)
        for name, tokens in files.items()
        for n, span in enumerate(reference_document_spans(tokens))
    ]
    assert [(path.rpartition("/")[2], *rest) for path, *rest in actual] == sorted(
        expected
    )


def test_handles_edge_case_file_listings(spark, tmp_path):
    np.array([1, SEPARATOR_TOKEN_ID], "<u2").tofile(tmp_path / "a.bin")
    path = (tmp_path / "a.bin").as_uri()
    listing = with_conflicting_columns(
        frame(spark, FILES_SCHEMA, [(path, 4), (path, 4), (None, 4), (path, None)]),
        "block",
        "start",
    )
    assert collect_tuples(count_tokens(listing, SEPARATOR_TOKEN_ID)) == [
        (path, 0, 0, 1, True)
    ]
    assert count_tokens(frame(spark, FILES_SCHEMA, []), SEPARATOR_TOKEN_ID).count() == 0
    with pytest.raises(Exception, match="whole number of 2-byte tokens"):
        count_tokens(frame(spark, FILES_SCHEMA, [(path, 3)]), SEPARATOR_TOKEN_ID)
