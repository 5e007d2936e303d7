"""Text corpus preprocessing for language model training.

| Module | Purpose |
|---|---|
| `language` | Detect the language of each document |
| `html_templates` | Extract the main content of web pages by inferring each host's template |
| `near_duplicates` | Cluster near-duplicates and keep one document per cluster |
| `decontamination` | Find exact and fuzzy matches of benchmark items |
| `toxicity` | Score toxicity using positive-unlabelled learning |
| `secret_scan` | Find and redact credentials |
| `token_counts` | Count tokens using a unigram vocabulary |
| `packing` | Pack documents into as few fixed-length sequences as possible |
| `token_shards` | Write packed token matrices for training |
| `neighbour_graph`, `graph_search` | Index embeddings and find nearest neighbours |

`queries` runs each module on a directory of input tables. The rest of the library never imports
these modules.
"""
