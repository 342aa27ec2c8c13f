"""Jobs that prepare text corpora for model training: duplicates, extraction, filtering, scoring, packing, chats."""
