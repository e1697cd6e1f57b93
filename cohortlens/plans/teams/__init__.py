"""Team analytics: squad comparisons, statistical profiles and market value drivers."""
