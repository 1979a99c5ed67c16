"""Plans over daily stock quotes and delivered quote files."""
