"""Artist audiences: membership, overlap and similarity clustering."""
