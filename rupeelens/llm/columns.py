"""Python columns that are costly to compute."""


def once(column_function):
    """The function marked so that Spark computes its column once per row.

    The optimiser copies deterministic expressions to every place that uses
    them, so a filter on such a column, or a second column made from it, would
    run the function over the text again.
    """
    return column_function.asNondeterministic()
