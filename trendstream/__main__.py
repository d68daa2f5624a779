from trendstream.cli import main

main()
