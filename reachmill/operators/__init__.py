"""DataFrame-to-DataFrame transformations with no dependency on storage paths or hard-coded dates."""
