import numpy as np
import pytest

from tradebook.llm.token_files import document_lengths


@pytest.mark.parametrize("width", [2, 4])
def test_lengths_match_a_plain_scan(spark, tmp_path, width):
    rng = np.random.default_rng(width)
    files = [rng.integers(0, k, n) for k, n in [(2, 50), (30, 4000), (9, 64), (900, 999)]]
    files += [np.array([2]), np.array([5]), np.array([], int), np.full(130, 7, int)]
    want = []
    for n, tokens in enumerate(files):
        (tmp_path / f"{n}.bin").write_bytes(tokens.astype(f"<u{width}").tobytes() + b"\1" * (n == 1))
        start = 0
        for at, token in enumerate(tokens):
            if token == 2:
                want.append((f"{n}.bin", start, at - start))
                start = at + 1
        if start < len(tokens):
            want.append((f"{n}.bin", start, len(tokens) - start))
    got = document_lengths(spark, str(tmp_path), separator=2, width=width, block_tokens=64).collect()
    assert sorted((r.path.split("/")[-1], r.start, r.n_tokens) for r in got) == sorted(want)
