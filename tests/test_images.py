import struct

import numpy as np
import pytest

from cinder.plans import images
from tests.conftest import data_dir


def bitmap(pixels: np.ndarray, upwards: bool = True) -> bytes:
    """A 24-bit bitmap file made up for the test; ``pixels`` is height x width x (red, green, blue)."""
    height, width, _ = pixels.shape
    rows = pixels[::-1, :, ::-1] if upwards else pixels[:, :, ::-1]
    body = b"".join(row.tobytes() + b"\0" * (-3 * width % 4) for row in rows)
    return (struct.pack("<2sIHHI", b"BM", 54 + len(body), 0, 0, 54)
            + struct.pack("<IiiHHIIiiII", 40, width, height if upwards else -height, 1, 24, 0, len(body), 0, 0, 0, 0)
            + body)


@pytest.mark.parametrize("upwards", [True, False])
def test_bitmap_round_trip(upwards):
    pixels = np.random.default_rng(1).integers(0, 256, (5, 7, 3), np.uint8)
    assert (images.decode_bitmap(bitmap(pixels, upwards)) == pixels).all()


def test_incomplete_files_are_not_readable():
    whole = bitmap(np.zeros((4, 4, 3), np.uint8))
    for content in (None, b"", whole[:30], whole[:-1], b"XX" + whole[2:]):
        assert images.decode_bitmap(content) is None


def test_scaling_averages_areas():
    pixels = np.arange(4 * 4 * 3, dtype=np.uint8).reshape(4, 4, 3)
    halved = pixels.reshape(2, 2, 2, 2, 3).mean(axis=(1, 3)) / 255
    assert np.allclose(images.scaled(pixels, 2), halved)
    assert np.allclose(images.scaled(np.full((5, 3, 3), 51, np.uint8), 4), 0.2)


def test_transfer_learning(spark):
    folder = data_dir("sf0.01")
    files = images.labelled_files(spark, folder)
    rows = {r["part"]: r for r in images.image_transfer_accuracy(spark, folder).collect()}
    assert sum(r["n_images"] + r["n_unreadable"] for r in rows.values()) == files.count()
    assert sum(r["n_images"] for r in rows.values()) == images.image_folder_load(spark, folder).count()
    assert rows["validation"]["accuracy"] > 0.6
    classes = {r["label"]: r for r in images.image_transfer_by_class(spark, folder).collect()}
    assert classes[None]["n_images"] == rows["validation"]["n_images"]
    assert classes[None]["accuracy"] == pytest.approx(rows["validation"]["accuracy"])
