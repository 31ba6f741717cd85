"""Picture jobs bound to ``image_files``, pictures stored as bitmap files under
``PART/CLASS/FILE``, and ``network_files``, a pretrained network.

Pictures are decoded and passed through the frozen network in Arrow batches
on the executors; only the small classifier on top is trained.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import onnxruntime
import pandas as pd
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinder.ml import features as fe
from cinder.ml import models
from cinder.session import run_folder
from cinder.sources.tables import read_table

PARTS = ("train", "validation")
# Width and height that the network takes.
SIDE = 32
PREDICTED_AT_ONCE = 256


def decode_bitmap(content: bytes | None) -> np.ndarray | None:
    """Height x width x (red, green, blue) of a complete uncompressed 24-bit
    bitmap, top row first; None for anything else."""
    if not content or len(content) < 54 or content[:2] != b"BM":
        return None
    start, _, width, height, _, depth, compression = struct.unpack_from("<IIiiHHI", content, 10)
    stride = (3 * width + 3) // 4 * 4
    if depth != 24 or compression or width <= 0 or not height or len(content) < start + stride * abs(height):
        return None
    rows = np.frombuffer(content, np.uint8, stride * abs(height), start).reshape(abs(height), stride)
    pixels = rows[:, :3 * width].reshape(abs(height), width, 3)[:, :, ::-1]
    return pixels[::-1] if height > 0 else pixels


def _overlap(size: int, wanted: int) -> np.ndarray:
    """Share of each of ``size`` pixels in each of ``wanted`` equal stretches."""
    edges = np.arange(wanted + 1) * size / wanted
    pixel = np.arange(size)
    shared = np.minimum(edges[1:, None], pixel + 1) - np.maximum(edges[:-1, None], pixel)
    return np.clip(shared, 0, None) * wanted / size


def scaled(pixels: np.ndarray, side: int = SIDE) -> np.ndarray:
    """``side`` x ``side`` x 3 values of 0 to 1, each the mean of the area it covers."""
    values = pixels.astype(np.float32) / 255
    if pixels.shape[:2] != (side, side):
        values = np.einsum("ah,hwc,bw->abc", _overlap(pixels.shape[0], side), values,
                           _overlap(pixels.shape[1], side), optimize=True)
    return values.astype(np.float32)


def labelled_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """``image_id, part, label, content`` of the files in the class folders of a part."""
    place = F.split("path", "/")
    return (read_table(spark, sf_dir, "image_files").where((F.size(place) == 3) & place[0].isin(*PARTS))
            .select("image_id", place[0].alias("part"), place[1].alias("label"), "content"))


def image_folder_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every readable picture with its part, label, size and pixel bytes (red,
    green and blue, top row first)."""
    def decode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            pixels = frame.pop("content").map(decode_bitmap)
            found = frame[pixels.notna()].copy()
            pixels = pixels.dropna()
            for at, name in enumerate(("height", "width", "n_channels")):
                found[name] = [p.shape[at] for p in pixels]
            found["data"] = [p.tobytes() for p in pixels]
            yield found

    return labelled_files(spark, sf_dir).mapInPandas(
        decode, "image_id bigint, part string, label string, height int, width int, n_channels int, data binary")


def image_features(files: DataFrame, network: bytes, side: int = SIDE) -> DataFrame:
    """``part, label, features``: what the network's last layer would read of
    each picture, null if the picture isn't readable."""
    shared = files.sparkSession.sparkContext.broadcast(network)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        session = onnxruntime.InferenceSession(shared.value, options, providers=["CPUExecutionProvider"])
        for whole in frames:
            for start in range(0, len(whole), PREDICTED_AT_ONCE):
                frame = whole.iloc[start:start + PREDICTED_AT_ONCE]
                pictures = [decode_bitmap(content) for content in frame["content"]]
                readable = [i for i, p in enumerate(pictures) if p is not None]
                found: list = [None] * len(frame)
                if readable:
                    planes = np.stack([scaled(pictures[i], side).transpose(2, 0, 1) for i in readable])
                    for i, row in zip(readable, session.run(["features"], {"image": planes})[0]):
                        found[i] = row
                yield pd.DataFrame({"part": frame["part"], "label": frame["label"], "features": found})

    return files.select("part", "label", "content").mapInPandas(
        run, "part string, label string, features array<float>")


def classified_pictures(spark: SparkSession, sf_dir: str) -> DataFrame:
    """``part, label, readable, right`` for every picture: whether a classifier
    trained on the network's features of the training pictures names its label.

    Without a readable training picture nothing is right.
    """
    network = read_table(spark, sf_dir, "network_files").orderBy("name").first()["content"]
    folder = run_folder(spark, "image_features")
    image_features(labelled_files(spark, sf_dir), bytes(network)).write.parquet(folder)
    rows = spark.read.parquet(folder)
    readable = F.col("features").isNotNull()
    seen = rows.where(readable).withColumn("features", array_to_vector("features"))
    train = seen.where(F.col("part") == "train")
    right = F.lit(False)
    if not train.isEmpty():
        classes = fe.label_indexer("label", "class").fit(train)
        model = models.logistic(max_iter=20, reg=0.05, mix=0.3).setLabelCol("class").fit(classes.transform(train))
        names = F.array(*map(F.lit, classes.labels))
        seen = model.transform(seen)
        right = F.get(names, F.col("prediction").cast("int")) == F.col("label")
    return (seen.select("part", "label", F.lit(True).alias("readable"), right.alias("right"))
            .unionByName(rows.where(~readable).select("part", "label", F.lit(False).alias("readable"),
                                                      F.lit(False).alias("right"))))


def image_transfer_accuracy(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pictures, unreadable files and accuracy of each part."""
    right = F.when(F.col("readable"), F.col("right").cast("double"))
    return classified_pictures(spark, sf_dir).groupBy("part").agg(
        F.count_if("readable").alias("n_images"), F.count_if(~F.col("readable")).alias("n_unreadable"),
        F.avg(right).alias("accuracy"))


def image_transfer_by_class(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Accuracy on the validation pictures of each class; a null label stands for all."""
    seen = classified_pictures(spark, sf_dir).where("readable AND part = 'validation'")
    return seen.rollup("label").agg(F.count(F.lit(1)).alias("n_images"),
                                    F.avg(F.col("right").cast("double")).alias("accuracy"))
