"""DataFrame transformations: type casting, marts, facts, and their underlying joins and rankings."""
