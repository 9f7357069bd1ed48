"""Fixed mapping between track condition labels and class codes."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, format_string, raise_error, when

# Class codes and the labels that runners select on the form.
LABELS = {0: "Dry", 1: "Some puddles", 2: "Lots puddles"}
DRY = 0


def encode_label(label: Column) -> Column:
    """Return the class code for a label, or null if there is no exact match."""
    return coalesce(*[when(label == text, code) for code, text in LABELS.items()])


def decode_label(class_code: Column) -> Column:
    """The label of a class code. Null stays null; any other code without a label fails the job."""
    unknown_code_error = raise_error(
        format_string("Class code %s has no label", class_code)
    )
    label_cases = [when(class_code == code, text) for code, text in LABELS.items()]
    return coalesce(*label_cases, when(class_code.isNotNull(), unknown_code_error))
