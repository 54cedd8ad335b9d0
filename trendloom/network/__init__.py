"""Build and analyse the co-occurrence network of entities mentioned in titles."""
