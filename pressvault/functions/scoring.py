"""Column expressions for classic TF-IDF relevance scoring."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr


def idf(doc_freq_col: str, total_docs: int) -> Column:
    """Compute a term's inverse document frequency from the named document frequency column."""
    return expr(f"1 + ln({total_docs:d} / ({doc_freq_col} + 1))")


def length_norm(field_length_col: str) -> Column:
    """Compute `1 / sqrt(length)`, truncated to three significant bits so that similar lengths rank equally."""
    exact_norm = f"(1 / sqrt({field_length_col}))"
    quantization_step = f"power(2, floor(log2({exact_norm})) - 2)"
    return expr(f"floor({exact_norm} / {quantization_step}) * {quantization_step}")


def round_score(score: Column) -> Column:
    """Round a score to six decimal places so that floating-point summation order cannot change the ranking."""
    return F.round(score, 6)
