from txguard.cli import main

main()
