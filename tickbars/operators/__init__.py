"""DataFrame -> DataFrame transformations over raw ticks, clean ticks, bars and the fact."""
