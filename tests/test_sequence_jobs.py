"""Archives filled from folders, splits and LZF exchanges, against the sources they came from."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pytest
from tessella.plans import sequence_jobs
from tessella.session import read_table

from .independent_codecs import lzf_decompress


@pytest.fixture()
def tile_sets(scratch):
    """Made-up tile sets: 40 keys of one set, and files that aren't tiles."""
    files = {f"many/{k}_img.png": b"%d" % k for k in range(-20, 20)}
    files |= {"one/7_a.png": b"x", "one/+7_b.png": b"y", "one/007_c.png": b"y", "a b/3_ü.png": b"z"}
    skipped = {"one/_1_x.png": "hidden", "one/.1_x.png": "hidden", "one/1_x.PNG": "other_suffix",
               "one/sub/1_x.png": "not_in_a_set", "3_x.png": "not_in_a_set", "one/5_.png": "empty",
               "one/x.png": "bad_name", "one/9999999999_x.png": "out_of_range"}
    for name, content in (files | {n: b"" if r == "empty" else b"-" for n, r in skipped.items()}).items():
        path = os.path.join(scratch, "sets", name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as f:
            f.write(content)
    return os.path.join(scratch, "sets"), files, skipped


def luma(px: np.ndarray) -> float:
    return float(px.mean() if px.shape[-1] == 1 else (px[..., :3] @ [0.114, 0.587, 0.299]).mean())


def test_splits_hold_every_cell_once(spark, small_tables):
    images = {r.image_id: r for r in read_table(spark, small_tables, "images").collect()}
    requests = {r.request_id: r for r in read_table(spark, small_tables, "split_requests").collect()}
    rows = sequence_jobs.archive_splits_job(spark, small_tables).collect()
    cells, errors = defaultdict(set), []
    ranges = defaultdict(lambda: defaultdict(list))
    for r in rows:
        q, image = requests[r.request_id], images[r.image_id]
        row, col = (sum(((r.zkey >> (2 * i + k)) & 1) << i for i in range(31)) for k in (1, 0))
        w, h = image.width // q.grid_cols, image.height // q.grid_rows
        px = np.frombuffer(image.pixels, np.uint8).reshape(image.height, image.width, image.channels)
        cell = px[row * h:(row + 1) * h, col * w:(col + 1) * w]
        assert (r.width, r.height, r.channels) == (w, h, 1 if image.channels == 1 else 3)
        errors.append(abs(luma(cell) - r.mean_luma))
        cells[r.request_id].add((row, col))
        ranges[r.request_id][r.range_id].append(r.zkey)
    assert max(errors) <= 20 and np.mean(errors) <= 2
    usable = {k for k, q in requests.items() if q.image_id in images and images[q.image_id].width > 0
              and q.grid_rows and 1 <= q.grid_rows <= images[q.image_id].height
              and q.grid_cols and 1 <= q.grid_cols <= images[q.image_id].width}
    assert cells.keys() == usable
    for k, own in cells.items():
        assert len(own) == requests[k].grid_rows * requests[k].grid_cols == sum(map(len, ranges[k].values()))
        spans = sorted((min(z), max(z)) for z in ranges[k].values())
        assert len(spans) <= 5 and (len(spans) > 1 or len(own) < 5)
        assert all(a[1] < b[0] for a, b in zip(spans, spans[1:]))
