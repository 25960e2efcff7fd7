"""Table-level jobs: each reads the landed tables it needs from a folder and returns one
result frame (writing quarantine, dead-letter or prediction tables where the job keeps them)."""
