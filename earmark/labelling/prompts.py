"""Prompt template for insight extraction."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from earmark.schema import LABELS, MAX_SUMMARY_LENGTH

# Built from the schema to keep the prompt in sync with the validation rules.
PROMPT_PREFIX = "\n".join(
    [
        "Label the customer message below.",
        "Answer with one bare JSON object and nothing else: no code fences, no commentary.",
        "The object must have these four keys, each with a string value:",
        *(
            f"- {field}: exactly one of {', '.join(values)}"
            for field, values in LABELS.items()
        ),
        f"- issue_summary: the main point, in at most {MAX_SUMMARY_LENGTH} characters",
        "",
        "Message:",
        "",
    ]
)
PROMPT_SUFFIX = "\n"


def build_prompt(text: Column | str) -> Column:
    """Return the instructions followed by the full, unescaped text in triple quotes."""
    return F.concat(F.lit(f'{PROMPT_PREFIX}"""'), text, F.lit(f'"""{PROMPT_SUFFIX}'))
