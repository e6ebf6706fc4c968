"""Production settings shared by the predefined queries and the corpus pipeline."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import crc32

from pressvault.llm.clustering import KMeansConfig
from pressvault.llm.jaccard import JaccardConfig
from pressvault.llm.mixing import MixPlan, SourceMixer
from pressvault.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from pressvault.llm.simhash import SimHashConfig
from pressvault.llm.tables import materialize_with_cleanup
from pressvault.llm.vector_codes import Quantizer
from pressvault.scratch import Materializer

SIMHASH_CONFIG = SimHashConfig(shingle_words=4, max_distance=4, seed=42)
JACCARD_CONFIG = JaccardConfig(shingle_words=3, percent=90)
MIN_REPEAT_BYTES = 200

KMEANS_CONFIG = KMeansConfig(dimensions=64, clusters=16, rounds=3, scale=64, seed=1)
QUANTIZER_CONFIG = Quantizer(parts=8, entries=16, rounds=6, scale=4096)

SOURCE_WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5
MAX_REPEATS = 2

TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT_ID = 0


def plan_source_mix(
    docs: DataFrame, keep: Materializer = materialize_with_cleanup
) -> MixPlan:
    """Plan a mix of 150% of the corpus word count, cycling source weights 5, 2, 1 and using a document at most twice."""
    mixer = SourceMixer(docs, keep=keep)
    return mixer.plan(mixer.weights_in_turn(SOURCE_WEIGHTS), [MIX_SHARE], MAX_REPEATS)[
        0
    ]


def build_packing_manifest(
    docs: DataFrame, keep: Materializer = materialize_with_cleanup
) -> DataFrame:
    """Return each piece's sequence and offset, with its token ids replaced by their CRC-32 checksum."""
    pieces = tokenize_and_split(
        docs, TOKENIZER_FILE, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"),
        SEQUENCE_TOKENS,
        keep=keep,
    )


def training_sequences(
    docs: DataFrame, keep: Materializer = materialize_with_cleanup
) -> DataFrame:
    """Build the packed training sequences, with their token ids and document start offsets."""
    pieces = tokenize_and_split(
        docs, TOKENIZER_FILE, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    )
    return assemble_sequences(pack_pieces(pieces, SEQUENCE_TOKENS, keep=keep))
