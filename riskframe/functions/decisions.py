"""Output formats for predicted default probabilities."""

from collections.abc import Sequence

from riskframe.functions.sql import literal

DEFAULT_THRESHOLD = 0.5
OUTPUT_METHODS = ("decision", "probability", "log_probability")


def decision(score: str, threshold: float = DEFAULT_THRESHOLD) -> str:
    """Build an expression that is 1 (reject) if the score is strictly above the threshold, else 0."""
    return f"int({score} > {literal(float(threshold))})"


def score_outputs(
    score: str, method: str = "decision", threshold: float = DEFAULT_THRESHOLD
) -> dict[str, str]:
    """Return the output column expressions for `method`. All evaluate to NULL unless the score is in [0, 1]."""
    p1 = f"if({score} BETWEEN 0 AND 1, double({score}), NULL)"
    probabilities = {"p0": f"(1 - {p1})", "p1": p1}
    if method == "decision":
        return {"decision": decision(p1, threshold)}
    if method == "probability":
        return probabilities
    if method == "log_probability":
        return {
            f"log_{name}": f"if({p} = 0, double('-inf'), ln({p}))"
            for name, p in probabilities.items()
        }
    raise ValueError(
        f"Unknown output method {method!r}; choose one of {', '.join(OUTPUT_METHODS)}."
    )


def select_score_outputs(
    score: str, methods: str | Sequence[str], threshold: float = DEFAULT_THRESHOLD
) -> dict[str, str]:
    """Return the output column expressions for a method name or a list of method names."""
    methods = [methods] if isinstance(methods, str) else methods
    return {
        name: expr
        for method in methods
        for name, expr in score_outputs(score, method, threshold).items()
    }


def json_response(p1: str) -> str:
    """Build an expression for the JSON string `{"prediction": [p0, p1]}`, or NULL if `p1` is NULL."""
    return f"if({p1} IS NULL, NULL, to_json(named_struct('prediction', array(1 - {p1}, {p1}))))"
