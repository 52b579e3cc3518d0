"""Detect persons, locations and national, religious or political groups with a pretrained NER model.

No model is bundled with this package. Any token classifier in the standard ONNX export format works: a folder with
``model.onnx``, its ``tokenizer.json``, and a ``config.json`` whose ``id2label`` defines tags such as ``B-PER``.

Models have a maximum sequence length, so each text is split into overlapping windows of subword tokens that
cover all of it. The windows are repartitioned across the cluster, so a long text does not cause a straggler task.
"""

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrays_zip,
    arrow_udf,
    col,
    count,
    get,
    greatest,
    inline,
    lag,
    least,
    lit,
    make_valid_utf8,
    sequence,
    struct,
    substring_index,
    transform,
    when,
)

from ticketveil import schemas
from ticketveil.operators.spans import with_matched_text
from ticketveil.schemas import SPAN_COLUMNS
from ticketveil.sources.storage import spread, get_parallelism

# Maps common NER labels to the entity types they are reported as. Other labels are ignored.
MODEL_LABELS = {
    "PER": "PERSON",
    "PERSON": "PERSON",
    "LOC": "LOCATION",
    "LOCATION": "LOCATION",
    "GPE": "LOCATION",
    "NORP": "NRP",
    "NRP": "NRP",
}

# The model is broadcast, so its size is checked first.
MAX_MODEL_BYTES = 1 << 30


class NameRecognizer:
    """An ONNX NER model, run standalone or as an analyzer's tagger. Executors need onnxruntime and tokenizers.

    Each window predicts tags for ``step`` subword tokens, with ``margin`` tokens of context on either side.
    """

    entity_types = frozenset(MODEL_LABELS.values())

    def __init__(
        self, spark: SparkSession, model_folder: str, step: int = 384, margin: int = 60
    ):
        model_file = spark.read.format("binaryFile").load(f"{model_folder}/model.onnx")
        if model_file.select("length").first().length > MAX_MODEL_BYTES:
            raise ValueError(
                f"{model_folder}/model.onnx is too large to broadcast; pass its findings as model_spans"
            )
        self._network = spark.sparkContext.broadcast(
            bytes(model_file.select("content").first().content)
        )
        self._tokenizer = (
            spark.read.text(f"{model_folder}/tokenizer.json", wholetext=True)
            .first()
            .value
        )
        tags = json.loads(
            spark.read.text(f"{model_folder}/config.json", wholetext=True).first().value
        )["id2label"]
        self._tags = [tags[str(tag_id)] for tag_id in range(len(tags))]
        self._step, self._margin = step, margin

    def spans(self, docs: DataFrame) -> DataFrame:
        """Return one span per entity in ``docs(doc_id, text)``, scored by its lowest-confidence word."""
        model_bc = self._network
        tokenizer_json = self._tokenizer
        step = self._step
        margin = self._margin

        @arrow_udf("array<struct<id: bigint, word: int, start_pos: int, end_pos: int>>")
        def tokenize_subwords(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            """Tokenize texts into subwords. Only a word's first subword carries the word index and offsets."""
            from tokenizers import Tokenizer

            tokenizer = Tokenizer.from_str(tokenizer_json)
            tokenizer.no_truncation()
            tokenizer.no_padding()

            def encode_text(text: str) -> list[tuple]:
                encoded = tokenizer.encode(text, add_special_tokens=False)
                word_ends = {
                    word: end
                    for word, (_, end) in zip(encoded.word_ids, encoded.offsets)
                }
                return [
                    (
                        (token_id, word, start, word_ends.pop(word))
                        if word in word_ends
                        else (token_id, None, None, None)
                    )
                    for token_id, word, (start, _) in zip(
                        encoded.ids, encoded.word_ids, encoded.offsets
                    )
                ]

            token_type = pa.struct(
                dict(
                    id=pa.int64(),
                    word=pa.int32(),
                    start_pos=pa.int32(),
                    end_pos=pa.int32(),
                )
            )
            for texts in batches:
                yield pa.array(
                    [encode_text(text or "") for text in texts.to_pylist()],
                    pa.list_(token_type),
                )

        @arrow_udf("array<struct<tag: int, chance: double>>")
        def classify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            import onnxruntime
            from tokenizers import Tokenizer

            # Find the special tokens that the model expects before and after a sequence.
            probe = Tokenizer.from_str(tokenizer_json).encode("a")
            content_idx = np.flatnonzero(np.array(probe.special_tokens_mask) == 0)
            prefix = probe.ids[: content_idx[0]]
            suffix = probe.ids[content_idx[-1] + 1 : sum(probe.attention_mask)]

            options = onnxruntime.SessionOptions()
            options.intra_op_num_threads = 1
            session = onnxruntime.InferenceSession(
                model_bc.value, options, providers=["CPUExecutionProvider"]
            )

            def predict_tags(window: list[int]) -> list[tuple]:
                ids = np.array([prefix + window + suffix], np.int64)
                inputs = {
                    "input_ids": ids,
                    "attention_mask": np.ones_like(ids),
                    "token_type_ids": np.zeros_like(ids),
                }
                logits = session.run(
                    None,
                    {node.name: inputs[node.name] for node in session.get_inputs()},
                )[0][0]
                logits = logits[len(prefix) : len(prefix) + len(window)]
                max_probs = 1 / np.exp(logits - logits.max(axis=1, keepdims=True)).sum(
                    axis=1
                )
                return list(zip(logits.argmax(axis=1).tolist(), max_probs.tolist()))

            prediction_type = pa.struct(dict(tag=pa.int32(), chance=pa.float64()))
            for windows in batches:
                yield pa.array(
                    list(map(predict_tags, windows.to_pylist())),
                    pa.list_(prediction_type),
                )

        def build_window(start: Column) -> Column:
            offset = least(start, lit(margin))
            context = F.slice("pieces", start - offset + 1, offset + step + margin)
            targets = F.slice("pieces", start + 1, step)
            return struct(
                start.alias("first"),
                offset.alias("lead"),
                context.id.alias("ids"),
                targets.alias("piece"),
            )

        window_starts = sequence(
            lit(0), greatest(array_size("pieces") - 1, lit(0)), lit(step)
        )
        windows = (
            docs.select(
                "doc_id", tokenize_subwords(make_valid_utf8("text")).alias("pieces")
            )
            .select("doc_id", inline(transform(window_starts, build_window)))
            .filter(array_size("ids") > 0)
            .repartition(get_parallelism(docs.sparkSession), "doc_id", "first")
        )
        tagged_words = (
            windows.withColumn(
                "verdict", F.slice(classify("ids"), col("lead") + 1, step)
            )
            .select("doc_id", inline(arrays_zip("piece", "verdict")))
            .select(
                "doc_id",
                "piece.*",
                get(lit(self._tags), "verdict.tag").alias("tag"),
                "verdict.chance",
            )
            .withColumn("entity_type", substring_index("tag", "-", -1))
            .filter(col("word").isNotNull() & col("entity_type").isin(*MODEL_LABELS))
            .replace(MODEL_LABELS, subset="entity_type")
        )

        by_word = Window.partitionBy("doc_id", "entity_type").orderBy("word")
        is_entity_start = col("tag").startswith("B-") | (
            lag("word").over(by_word) != col("word") - 1
        )
        return (
            tagged_words.withColumn(
                "name", count(when(is_entity_start, True)).over(by_word)
            )
            .groupBy("doc_id", "entity_type", "name")
            .agg(
                F.min("start_pos").alias("start_pos"),
                F.max("end_pos").alias("end_pos"),
                F.round(F.min("chance"), 3).alias("score"),
            )
            .filter(col("start_pos") < col("end_pos"))
            .select(*SPAN_COLUMNS)
        )


def pretrained_name_recognition(
    spark: SparkSession, folder: str, model_folder: str
) -> DataFrame:
    """Run an ONNX model on all tickets and return the person, location and group spans with their ``matched`` text."""
    tickets = spark.read.schema(schemas.TICKETS).parquet(f"{folder}/tickets.parquet")
    docs = spread(tickets, "doc_id").dropDuplicates(["doc_id"]).select("doc_id", "text")
    return with_matched_text(NameRecognizer(spark, model_folder).spans(docs), docs)
