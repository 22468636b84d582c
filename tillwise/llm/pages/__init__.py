"""Extract the main text of web pages using a conditional random field over their leaf blocks."""
