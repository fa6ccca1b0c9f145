"""Raw inputs: declared schemas and schema-checked readers."""

from .readers import Inputs, MissingColumnsError, conform, read_input, read_inputs, read_one
from .schemas import INPUT_NAMES, SCHEMAS

__all__ = [
    "INPUT_NAMES",
    "SCHEMAS",
    "Inputs",
    "MissingColumnsError",
    "conform",
    "read_input",
    "read_inputs",
    "read_one",
]
