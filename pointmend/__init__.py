"""pointmend: find, plan and merge duplicate survey-point registrations with Spark.

The library works on a four-level tree of versioned tables linked by text ids:

    bases.globalid <- ocupacoes.parentglobalid
    ocupacoes.globalid <- foto_{pano,bolha,altura,croqui}.parentglobalid
    foto_*.globalid <- attachments.rel_globalid

Every operator is a function from DataFrames to DataFrames. A whole table of
correction rules is matched, checked and applied in one distributed plan; the
oldest point of each rule survives, the duplicates' visits are re-linked to it
and the duplicates are removed. Photos and attachments are never copied or
deleted.
"""

__all__ = ["config"]
