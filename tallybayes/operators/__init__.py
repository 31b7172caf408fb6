"""DataFrame operators: model statistics, scoring, evaluation, sketches and sampling."""
