"""Stop words removed during text analysis."""

# Spark ML's default English stop words, in alphabetical order. Entries with an apostrophe are
# omitted because no analyzer preserves apostrophes.
STOP_WORDS = tuple("""
    a about above after again against all am an and any are as at
    be because been before being below between both but by
    can cannot could did do does doing don down during each few for from further
    had has have having he her here hers herself him himself his how
    i if in into is it its itself just me more most my myself no nor not now
    of off on once only or other ought our ours ourselves out over own
    s same she should so some such
    t than that the their theirs them themselves then there these they this those through to too
    under until up very was we were what when where which while who whom why will with would
    you your yours yourself yourselves
    """.split())
