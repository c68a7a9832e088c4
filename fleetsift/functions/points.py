"""SQL expressions for linear interpolation between known points."""


def known_point_sql(value: str, position: str) -> str:
    """Build SQL for a struct of a position and its value, or null if the value is null."""
    return (
        f"if({value} IS NULL, NULL, named_struct('at', {position}, 'value', {value}))"
    )


def interpolate_sql(prev_point: str, next_point: str, position: str) -> str:
    """Build SQL that linearly interpolates between two points at `position`, or gives null if either point is null."""
    dy = f"({next_point}.value - {prev_point}.value)"
    dx = f"({next_point}.at - {prev_point}.at)"
    return f"{prev_point}.value + {dy} * ({position} - {prev_point}.at) / {dx}"
