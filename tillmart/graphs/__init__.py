"""Graph analytics: product co-occurrence in baskets and identity resolution by shared email address."""
