"""Models trained on catalog text and score histories."""
